"""End-to-end sync tests on the sample office dataset, with hand-computed expected results."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from docferry.plans import steps
from docferry.schemas import (
    ACCOUNTS,
    DOC_FOLDERS,
    DOC_REGISTRY,
    FILE_MANIFEST,
    FOLDER_MANIFEST,
    SYNC_STATE,
)
from docferry.settings import RunSettings
from docferry.sources.landed import LandedSource
from tests.support import office
from tests.support.office import BLOBS, EXPECTED_DOCUMENTS, ITEMS
from tests.support.tables import RUN_TIME

NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)
DATA_TABLES = (FILE_MANIFEST, FOLDER_MANIFEST, DOC_REGISTRY, DOC_FOLDERS)


def test_run_settings_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        RunSettings(datetime(2026, 3, 3))
