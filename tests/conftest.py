"""Shared test fixtures. TEST_DATA_DIR points to the directory containing the sample tables."""

import os

import pytest
from reviewsift.session import local_session
from reviewsift.sources.tables import read_stop_words


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def stop_words(spark, data_dir):
    return read_stop_words(spark, data_dir)


@pytest.fixture(scope="session")
def training_output(tmp_path_factory):
    return tmp_path_factory.mktemp("training")
