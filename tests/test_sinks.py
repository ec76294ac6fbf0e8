import os

from pricevault.sinks import lake, tables


def _rows(spark, rows):
    return spark.createDataFrame(rows, "date string, code string, value string, seq long")


def test_upsert_last_row_wins_within_and_across_batches(spark, out_dir):
    path = f"{out_dir}/keyed"
    tables.upsert(_rows(spark, [("01/01/2025", "USD", "1", 1), ("01/01/2025", "USD", "2", 2),
                                (None, "EUR", "3", 3)]), path, ["date", "code"], "seq")
    got = tables.upsert(_rows(spark, [("01/01/2025", "USD", "9", 4), (None, "EUR", None, 5),
                                      ("02/01/2025", "usd", "7", 6)]), path, ["date", "code"], "seq")
    assert sorted((r.date or "", r.code, r.value) for r in got.collect()) == [
        ("", "EUR", None), ("01/01/2025", "USD", "9"), ("02/01/2025", "usd", "7")]


def test_insert_if_absent_first_row_wins_and_is_idempotent(spark, out_dir):
    path = f"{out_dir}/first"
    batch = _rows(spark, [("01/01/2025", "USD", "1", 2), ("01/01/2025", "USD", "2", 1), (None, "EUR", "3", 3)])
    tables.insert_if_absent(batch, path, ["date", "code"], "seq")
    again = tables.insert_if_absent(batch.union(_rows(spark, [("01/01/2025", "USD", "5", 0)])),
                                    path, ["date", "code"], "seq")
    assert sorted((r.date or "", r.code, r.value) for r in again.collect()) == [
        ("", "EUR", "3"), ("01/01/2025", "USD", "2")]


def test_versioned_full_refresh_reads_one_version(spark, out_dir):
    path = f"{out_dir}/fact"
    tables.write_versioned(_rows(spark, [("a", "b", "c", 1)]), path)
    tables.write_versioned(_rows(spark, [("x", "y", "z", 2), ("x", "y", "w", 3)]), path)
    assert sorted(r.value for r in tables.read_versioned(spark, path).collect()) == ["w", "z"]


def _documents(spark, keys, body):
    return spark.createDataFrame([(site, f"historical/metals/{name}", body) for site, name in keys], "site string, lake_key string, body string")


def _files(root):
    """The data files of each document's folder, by the folder's place below ``root``."""
    root = root.removeprefix("file:")
    return {os.path.relpath(at, root): [f for f in names if not f.startswith((".", "_"))] for at, _, names in os.walk(root) if "/name=" in at}


def test_documents_are_written_by_several_tasks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(lake, "DOCS_PER_TASK", 5)
    # The colon is escaped in folder names, so that Spark's writer makes these files; it names them by task.
    lake.write_documents(_documents(spark, [("s:1", f"{n}.json") for n in range(40)], "{}"), out_dir)
    files = _files(out_dir)
    assert len(files) == 40 and all(len(names) == 1 for names in files.values())
    assert len({names[0].split("-")[1] for names in files.values()}) > 2


def test_new_documents_cost_one_file_and_are_replaced_alone(spark, out_dir):
    days = [("s1", f"2025-01-0{n}.json") for n in range(1, 6)]
    lake.write_documents(_documents(spark, days[:4], '{"é":null}'), out_dir)
    place = f"{out_dir.removeprefix('file:')}/historical/metals/site=s1"
    assert all(os.listdir(f"{place}/name={name}") == ["part-0.txt"] for _, name in days[:4])
    os.mkdir(f"{place}/name={days[4][1]}")  # as a task that was stopped leaves it
    lake.write_documents(_documents(spark, days[3:], "[2]"), out_dir)
    got = {r.path.split("/")[-1]: r.body for r in lake.read_documents(spark, out_dir).collect()}
    assert got == {name: '{"é":null}' if n < 3 else "[2]" for n, (_, name) in enumerate(days)}
    assert all(len(names) == 1 for names in _files(out_dir).values())
