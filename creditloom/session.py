"""Spark session setup for the command-line jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession


def build_session(app_name: str = "creditloom") -> SparkSession:
    """Build a session, leaving the master, resource and shuffle settings to ``spark-submit``."""
    conf = SparkConf().setAppName(app_name)
    conf.set("spark.ui.enabled", "false")
    conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return SparkSession.builder.config(conf=conf).getOrCreate()
