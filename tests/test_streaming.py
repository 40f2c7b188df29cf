import os

import pyarrow.parquet as pq

from careflow.streaming import edit_streams as S
from careflow.sources.snapshots import read_latest
from tests.oracle import assert_same


def _arrivals(sf001, folder, parts):
    """Split the edits into files that arrive out of entry order; the last file repeats
    rows of the first (resubmitted copies)."""
    table = pq.read_table(os.path.join(sf001, "stage_edits.parquet"))
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    chunks.reverse()
    chunks.append(chunks[0].slice(0, 50))
    paths = []
    for i, c in enumerate(chunks):
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
    return chunks, paths


def _stream_in_two_runs(spark, sf001, scratch_dir, build):
    src = os.path.join(scratch_dir, "in")
    chunks, paths = _arrivals(sf001, src, 4)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for c, p in zip(chunks[:2], paths[:2]):
        pq.write_table(c, p)
    S.run_to_table(build(S.edit_stream(spark, src, files_per_trigger=1)), out, ck).awaitTermination()
    for c, p in zip(chunks[2:], paths[2:]):
        pq.write_table(c, p)
    # Restart from the same checkpoint: only the new files are read.
    S.run_to_table(build(S.edit_stream(spark, src, files_per_trigger=1)), out, ck).awaitTermination()
    return read_latest(spark, out)


def test_status_counts_survive_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, scratch_dir, S.stage_status_counts)
    assert_same(got, sf001, S.STREAM_STAGE_STATUS_COUNTS_SQL)


def test_daily_counts_survive_restart(spark, sf001, scratch_dir):
    got = _stream_in_two_runs(spark, sf001, scratch_dir, S.daily_edit_counts)
    assert_same(got, sf001, S.STREAM_DAILY_EDIT_COUNTS_SQL)


def test_stream_queries_match_batch(spark, sf001):
    assert_same(S.run_stream_stage_status_counts(spark, sf001), sf001, S.STREAM_STAGE_STATUS_COUNTS_SQL)
    assert_same(S.run_stream_daily_edit_counts(spark, sf001), sf001, S.STREAM_DAILY_EDIT_COUNTS_SQL)


def test_collections_keep_latest_edit(spark, sf001):
    from tests.oracle import duck
    from careflow.plans.workflow import _day_sql
    got = {r.id: r for r in S.run_stream_apply_collections(spark, sf001).collect()}
    want = duck(sf001).execute(f"""
        SELECT delivery_id, status, coalesce({_day_sql("CAST(timezone('UTC', entered_at) AS DATE)")}),
               entered_by, mvc, comments FROM (
          SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_at DESC, edit_id DESC) AS rn
          FROM stage_edits WHERE stage = 'collection' AND delivery_id IS NOT NULL AND status IN ('Full', 'Partial'))
        WHERE rn = 1""").fetchall()
    assert len(got) == len(want)
    for d, status, day, by, mvc, comments in want:
        r = got[d]
        assert (r.collection_status, r.collection_date, r.dispensed_by, r.mvc, r.collection_comments) == \
            (status, day, by, mvc, comments)
