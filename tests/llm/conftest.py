"""Spark's Python workers need the library on their path."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def library_path(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root
