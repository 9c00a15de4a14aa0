"""Writers: topic stores, keyed last-write-wins tables and the line archive."""
