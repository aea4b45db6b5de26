import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aurix-llm-test-")
    builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    settings = {"spark.sql.shuffle.partitions": "4", "spark.sql.session.timeZone": "UTC", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.checkpoint.dir": os.path.join(scratch, "shared")}
    session = builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session
