"""Published files against a plain Python reading of them, mirrored, imported and compared."""

import hashlib
import os
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from klinekit import schema as S
from klinekit.plans import archive, jobs
from klinekit.sources.tables import read_archive_files, read_stored, read_symbols, table_path
from klinekit.streaming.archive import read_mirror, start_archive_mirror
from tests.compare import _norm


def candle(line, day):
    """The fields of a line, or None if it is no candle of that day."""
    fields = line.split(",")
    if len(fields) != 12:
        return None
    for i, name in enumerate(S.FEED_COLUMNS[:-1]):
        form = r"[+-]?\d+" if name in S.INTEGER_COLUMNS else r"[+-]?(\d+(\.\d{0,8})?|\.\d{1,8})"
        if not re.fullmatch(form, fields[i]):
            return None
        fields[i] = int(fields[i]) if name in S.INTEGER_COLUMNS else Decimal(fields[i])
    for i in (0, 6):
        fields[i] //= 1000 if fields[i] >= 10**14 else 1
    return fields if datetime.fromtimestamp(fields[0] / 1000, UTC).date() == day else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no tables in {folder}")
    files, newest, want = read_archive_files(spark, table_path(folder, "archive_files")), {}, {}
    for f in sorted(files.collect(), key=lambda f: (f.landed_at, f.file_id)):
        if hashlib.sha256(f.content.encode()).hexdigest() == f.sha256:
            newest[f.symbol, f.day] = f
    for f in newest.values():
        for k, line in enumerate(re.split("\r?\n", f.content)):
            fields = None if k == 0 and line.startswith("open_time") else candle(line, f.day)
            if fields:
                want.setdefault((f.symbol, fields[0]), (*fields[1:], f.file_id))
    return folder, files, newest, want


def keyed(df, columns):
    rows = [tuple(map(_norm, r)) for r in df.select(*S.KEY, *columns).collect()]
    found = {r[:2]: r[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def plain(want):
    return {key: tuple(map(_norm, row)) for key, row in want.items()}


def test_mirror_survives_a_restart(case, spark, tmp_folder):
    """Files land in two parts, some of them twice; the last batch runs again."""
    _, files, _, want = case
    landing, mirror, checkpoint = (os.path.join(tmp_folder, name) for name in ("landing", "mirror", "checkpoint"))
    run = lambda: start_archive_mirror(spark, landing, mirror, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()
    for part in ("file_id % 3 != 0", "file_id % 4 != 1 OR file_id % 3 = 0"):
        files.where(part).coalesce(1).write.mode("append").parquet(landing)
        run()
    jobs.remove_own_folder(spark, os.path.join(checkpoint, "commits", "1"))
    run()
    assert keyed(read_mirror(spark, mirror), [*S.VALUE_COLUMNS, "file_id"]) == plain(want)
    assert spark.read.parquet(os.path.join(mirror, "rejects")).count() > 0


def test_import_adds_only_what_is_missing(case, spark, tmp_folder):
    folder, files, _, want = case
    path, symbols = os.path.join(tmp_folder, "candles"), read_symbols(spark, table_path(folder, "symbols"))
    stored = read_stored(spark, table_path(folder, "candle_store"))
    jobs.write_candles(stored, path)
    old, known = stored.select(*S.KEY).collect(), {r.symbol for r in symbols.collect()}
    for _ in range(2):
        after = archive.import_archive(spark, path, files, symbols)
        assert after.exceptAll(stored).count() == len({k for k in want if k[0] in known} - set(map(tuple, old)))
        assert stored.exceptAll(after).count() == 0
    assert spark.read.parquet(archive.imports_path(path)).groupBy("batch").sum("candles").first()[1] == sum(k[0] in known for k in want)


def test_comparison_counts_every_minute(case, spark):
    folder, files, newest, want = case
    stored = {(r.symbol, r.open_time): r for r in read_stored(spark, table_path(folder, "candle_store")).distinct().collect()}
    counts, differing, today = defaultdict(lambda: [0] * 4), defaultdict(set), lambda t: datetime.fromtimestamp(t / 1000, UTC).date()
    for key in stored.keys() | want.keys():
        day = key[0], today(key[1])
        other = {n for n, v in zip(S.VALUE_COLUMNS, want[key], strict=False) if stored[key][n] != v} if key in stored and key in want else ()
        counts[day][(1 if other else 0) if key in stored and key in want else 2 if key in stored else 3] += 1
        differing[day].update(other)
    want_rows = {day: (*counts[day], tuple(n for n in S.VALUE_COLUMNS if n in differing[day])) for day in newest}
    got = {(r.symbol, r.day): (*r[2:6], tuple(r.differing)) for r in archive.reconcile_archive(read_stored(spark, table_path(folder, "candle_store")), files).collect()}
    if "odd" in folder:  # Stored copies differ there, and any of them may be compared.
        assert {d: (r[0] + r[1], *r[2:4]) for d, r in got.items()} == {d: (r[0] + r[1], *r[2:4]) for d, r in want_rows.items()}
    else:
        assert got == want_rows
