"""Jobs: each reads the feed's tables below a folder and returns a DataFrame.

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
``<name>.parquet`` tables, pins the session to UTC and builds one lazy plan.
Jobs that publish or store data write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
