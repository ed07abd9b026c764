"""Text files as input: imports of a growing folder, songs, and what is put aside."""

import os
from collections import Counter

import pytest

from quarry.operators.points import parse_points
from quarry.operators.redirects import MOST_EDITS, redirect_map
from quarry.operators.weblog import PARSED_COLUMNS, parse_log
from quarry.plans import song_jobs
from quarry.sources.imports import import_log_files, read_imported
from tests.conftest import data_root


def put(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + end)


def request(uri: str, status: int = 200) -> str:
    return f'h.example.org - - [18/Apr/2026:10:00:00 -0400] "GET {uri} HTTP/1.0" {status} 7'


def test_imports_follow_files_that_come_and_grow(spark, tmp_dir):
    folder, target = f"{tmp_dir}/logs", f"{tmp_dir}/parsed"
    a, b, c = "web01/access log+1.log", "web01/ü%20.log", "c.log"
    first = {a: [request("/1"), "", "", request("/2\r")], b: [request("/1")]}
    for name, lines in first.items():
        put(folder, name, lines)

    def check(files: dict[str, list[str]], got) -> None:
        rows = [(name, line) for name, lines in files.items() for line in lines]
        want = parse_log(spark.createDataFrame(rows, "log_file string, line string")).collect()
        kept = got.select("log_file", *PARSED_COLUMNS).collect()
        assert Counter(map(str, kept)) == Counter(map(str, want))

    check(first, import_log_files(spark, folder, target))
    check(first, import_log_files(spark, folder, target))
    grown = {a: first[a] + [request("/3")], b: first[b], c: [request("/cut")[:-20]]}
    put(folder, a, grown[a])
    put(folder, c, grown[c], end="")
    check(grown, import_log_files(spark, folder, target))
    grown[c] = [request("/cut"), request("/cut")]
    put(folder, c, grown[c])
    check(grown, import_log_files(spark, folder, target))
    # An import that broke off before it recorded its files leaves nothing to see.
    spark.read.parquet(f"{target}/lines").where("_seq = 0").drop("_seq").write.parquet(f"{target}/lines/_seq=9")
    check(grown, read_imported(spark, target))
    check(grown, import_log_files(spark, folder, target))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_redirects(requests: list[tuple[str, int]]) -> dict:
    missed, served = Counter(), Counter()
    for uri, status in requests:
        path = uri.split("?")[0]
        missed[path] += status == 404
        served[path] += status in (200, 304)
    out = {}
    for path in (p for p, n in missed.items() if n and not served[p]):
        near = [(edits(path, t), -n, t) for t, n in served.items() if n and abs(len(t) - len(path)) <= MOST_EDITS]
        best = min(near, default=(9, 0, None))
        out[path] = (missed[path], *((best[2], best[0]) if best[0] <= MOST_EDITS else (None, None)))
    return out


def redirects_of(spark, requests):
    table = spark.createDataFrame(requests, "uri string, status int")
    return {r.path: tuple(r)[1:] for r in redirect_map(table).collect()}


def test_redirects_of_short_long_and_odd_paths(spark):
    served = ["/", "", "é", "/a", "/abc", "/abd", "/abd", "/images/" + "x" * 3000, "/über/café.html", "/A/b/c"]
    missed = ["x", "/b", "/ab", "/bac", "/xyz", "/images/y" + "x" * 2999, "/imags/" + "x" * 2999, "/uber/cafe.html",
              "/a/b/c", "ab/abc", "/abcde", "/abcdef?q=1", "?", "/images/" + "y" * 3000, "日本語"]
    requests = [(u, 200) for u in served] + [(u, 404) for u in missed] + [("/abc", 404), ("/gone", 500)]
    assert redirects_of(spark, requests) == plain_redirects(requests)


def test_redirects_of_a_whole_log(spark):
    log = parse_log(spark.read.parquet(data_root("sf0.001") + "/access_log.parquet"))
    requests = [tuple(r) for r in log.where("uri is not null").select("uri", "status").collect()]
    got = redirects_of(spark, requests)
    assert got == plain_redirects(requests) and any(t for _, t, _ in got.values())


def test_copies_of_a_song_share_a_split(spark, tmp_dir):
    lines = ["year,a,b"] + [f"{1950 + i % 50},{i / 7},{i}" for i in range(400)]
    again = [f"{1950 + i % 50}.0, {i / 7:.17g},{i}.0,," for i in range(400)]
    put(f"{tmp_dir}/songs", "part-1.csv", lines)
    put(f"{tmp_dir}/songs", "part-2.csv", [*again, "1999,1", "", "2001,1,-0.0", "2001,1,0", "2001,1,2,\r"])
    rows = song_jobs.prepare_text_songs(spark, f"{tmp_dir}/songs", f"{tmp_dir}/out").collect()
    assert len(rows) == 802 and min(r.label for r in rows) == 0
    split = {}
    for r in rows:
        assert split.setdefault((r.label, *r.features), r.split) == r.split
    assert 280 < Counter(split.values())["train"] < 360
    put_aside = spark.read.parquet(f"{tmp_dir}/out/lines").where("outcome = 'rejected'").collect()
    assert Counter((os.path.basename(r.file), r.reason) for r in put_aside) == {
        ("part-1.csv", "unparsable"): 1, ("part-2.csv", "unparsable"): 2, ("part-2.csv", "width"): 1}


def test_trailing_commas_take_linear_time_and_only_commas_go(spark):
    lines = [(1, "2001,1,2,\r"), (2, "2001,1,2,,"), (3, "2001,1" + "," * 1_000_000), (4, "," * 1_000_000 + "x")]
    parsed = {r.line_no: (r.valid, r.n_features) for r in parse_points(
        spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert parsed[2] == (True, 2) and parsed[3] == (True, 1)
    assert not parsed[1][0] and not parsed[4][0]


def test_rejected_songs_can_be_read_back(spark, tmp_dir):
    prep = song_jobs.prepared(spark, data_root("sf0.001"))
    song_jobs.write_prepared(prep, f"{tmp_dir}/out")
    got = song_jobs.read_rejected(spark, f"{tmp_dir}/out")
    assert sorted(got.collect()) == sorted(prep.rejected.collect()) and got.count() > 0


def test_a_released_model_scores_as_it_was_tested(spark, tmp_dir):
    prep = song_jobs.stored(spark, data_root("sf0.01"), "release_test")
    compared = {r.model: r.rmse for r in song_jobs.compare_models(prep).where("split = 'val'").collect()}
    row = song_jobs.release_model(prep, f"{tmp_dir}/model").first()
    assert row.val_rmse == pytest.approx(min(compared.values())) == pytest.approx(compared[row.model])
    loaded = song_jobs.R.load_linear_model(spark, f"{tmp_dir}/model")
    scored = loaded.predict(prep.points.where("split = 'test'"))
    assert song_jobs.R.rmse(scored).first().rmse == pytest.approx(row.test_rmse)
    assert row.n_fit == prep.points.where("split != 'test'").count() and loaded.offset == prep.offset
    for name in song_jobs.MODELS:
        own = song_jobs.fit_linear_model(name, prep).predict(prep.points.where("split = 'val'"))
        assert song_jobs.R.rmse(own).first().rmse == pytest.approx(compared[name], rel=1e-6)
