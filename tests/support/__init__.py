"""Shared test utilities: synthetic tables, fake services and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
