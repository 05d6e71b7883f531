"""Repaired trip lines and vehicles in service, against hand-worked and brute-force answers."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from transitlake.operators import joins
from transitlake.plans.outputs import repaired_trip_table
from transitlake.plans.reports import enriched_current

LINE = "source_file string, Date string, TransportType string, Route string, DepartureTime string, ArrivalTime string, Passengers int, DepartureStation string, ArrivalStation string, Delay int"


def test_copies_add_up_to_the_current_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert repaired_trip_table(spark, base).agg(F.sum("n_copies")).first()[0] == enriched_current(spark, base).count()


def test_tasks_follow_the_table_that_is_cheaper_to_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUPED_ROWS", 10)
    assert joins.spread(spark.range(3), ["id"], counted=spark.range(2000)).rdd.getNumPartitions() == 201
