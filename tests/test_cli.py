"""End-to-end tests for the command-line interface."""

import csv
import json
import uuid

import pytest

from starwright.cli import main
from tests.shop import line
from tests.support import data_folder


def test_runs_job_by_name(spark, tmp_path):
    job_name = "quality.reconciliation.referential_integrity_audit"
    output_path = str(tmp_path / "result")
    assert main(["job", job_name, data_folder("sf0.001"), "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 14
