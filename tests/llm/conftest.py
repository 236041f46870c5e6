"""Corpus operators run Python inside Spark tasks, which must find this package."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def tasks_find_the_package(spark: SparkSession):
    sc = spark.sparkContext
    sc.environment["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
