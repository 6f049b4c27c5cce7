"""Shared fixtures: one local Spark session and the hand-built golden log."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("learntrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


LOG_SCHEMA = ("row_id bigint, timestamp bigint, user_id int, content_id smallint, "
              "content_type_id tinyint, task_container_id smallint, user_answer tinyint, "
              "answered_correctly tinyint, prior_question_elapsed_time float, "
              "prior_question_had_explanation boolean")

# A nine-row log made up for the tests: two users, one lecture, two
# two-question bundles and a day-long gap.
GOLDEN_ROWS = [
    (0, 0, 1, 0, 0, 0, 1, 1, None, None),
    (1, 30000, 1, 1, 0, 1, 0, 0, 20000.0, False),
    (2, 30000, 1, 2, 0, 1, 2, 1, 20000.0, False),
    (3, 90000, 1, 7, 1, 2, -1, -1, None, None),
    (4, 450000, 1, 0, 0, 3, 1, 1, 15500.0, True),
    (5, 90450000, 1, 1, 0, 4, 3, 1, 400000.0, True),
    (6, 90450000, 1, 2, 0, 4, 0, 0, 400000.0, True),
    (7, 0, 2, 0, 0, 0, 0, 0, None, None),
    (8, 660000, 2, 1, 0, 1, 3, 1, 9000.0, True),
]


@pytest.fixture()
def golden_log(spark):
    return spark.createDataFrame(GOLDEN_ROWS, LOG_SCHEMA)


@pytest.fixture()
def golden_questions(spark):
    return spark.createDataFrame(
        [(0, 0, 0, 1, "51 131 162"), (1, 1, 1, 3, "0"), (2, 2, 2, 3, None)],
        "question_id int, bundle_id int, correct_answer int, part int, tags string")
