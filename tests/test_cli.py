"""Test the reports, jobs and streams exposed through the CLI."""

import json
import uuid

import pyarrow.parquet as pq
import pytest
from wardlake import catalog


def test_all_catalog_entries_have_docstrings():
    assert all(
        function.__doc__
        for function in (catalog.REPORTS | catalog.JOBS | catalog.STREAMS).values()
    )
