"""Whole jobs fail clearly, before writing anything, when an input table is missing."""

from __future__ import annotations

import tempfile

import pytest

from fieldlens.plans import reviews, taxi
from fieldlens.session import MissingInputError


@pytest.mark.parametrize("job", [reviews.review_text_mining,
                                 taxi.taxi_tip_rd_study])
def test_missing_table_is_a_clear_error(spark, job):
    empty = tempfile.mkdtemp(prefix="fieldlens-empty-")
    with pytest.raises(MissingInputError, match="not found"):
        job(spark, empty)
