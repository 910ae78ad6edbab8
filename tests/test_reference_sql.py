"""Every query with reference SQL returns the same rows as DuckDB.

Runs at sf0.01 and on the odd tables (nulls, repeated rows and keys,
quoted labels, dirty dates).
"""

from __future__ import annotations

import pytest

from corpuslens.plans import queries, reference_sql, reference_sql_names
from helpers import assert_same_rows, duckdb_rows

# Queries whose SQL states the final table of an incremental job; the batch
# job with the same result is compared here, the incremental job in its own tests.
BATCH_EQUIVALENT = {
    "streaming_source_term_counts": "source_term_counts",
    "streaming_event_term_counts": "event_term_counts",
    "streaming_kl_to_corpus": "kl_to_corpus",
    "streaming_daily_volume": "daily_source_volume",
    "stream_redelivery_dedup": None,
}

NAMES = [n for n in reference_sql_names() if BATCH_EQUIVALENT.get(n, n) is not None]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job = getattr(queries, BATCH_EQUIVALENT.get(name, name))
    cols, rows = duckdb_rows(tables_dir, reference_sql(name))
    assert_same_rows(job(spark, tables_dir), cols, rows)
