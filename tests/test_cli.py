"""The command-line runner end to end on folder-backed topics."""

from __future__ import annotations

from helpers import BASIC_RULES, reading_json, records
from roomsense.cli import main
from roomsense.sources.topics import READINGS_TOPIC, TEMPERATURE_ALERTS_TOPIC, WINDOW_ALERTS_TOPIC, TopicFolder


def test_cli_runs_both_jobs(spark, tmp_path):
    source = TopicFolder(str(tmp_path / "source"))
    values = [reading_json(1, "2024-01-01 12:00:05", 42, 50), reading_json(2, "2024-01-01 12:00:35", 44, 85)]
    source.mirror_batch(records(spark, values), 0)
    rules_csv = tmp_path / "rules.csv"
    lines = ["id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"]
    lines += [",".join([str(r[0]), *r[1:6], f'"{r[6]}"']) for r in BASIC_RULES]
    rules_csv.write_text("\n".join(lines) + "\n", encoding="utf-8")
    sink = TopicFolder(str(tmp_path / "sink"))
    common = ["--source-folder", source.root, "--sink-folder", sink.root, "--available-now"]
    main(["windowed-alerts", "--rules", str(rules_csv), "--checkpoint", str(tmp_path / "c1"),
          "--output", str(tmp_path / "o1"), "--deterministic-keys", *common])
    main(["reading-alerts", "--checkpoint", str(tmp_path / "c2"), "--output", str(tmp_path / "o2"), *common])
    window_keys = {bytes(r.key).decode() for r in sink.read(spark, WINDOW_ALERTS_TOPIC).collect()}
    assert window_keys and all(k.count("/") == 2 for k in window_keys)
    assert sink.read(spark, TEMPERATURE_ALERTS_TOPIC).count() == 2
    assert source.read(spark, READINGS_TOPIC).count() == 2
    main(["read-alerts", "--source-folder", sink.root, "--checkpoint", str(tmp_path / "c3"), "--output", str(tmp_path / "o3"), "--available-now"])
    assert spark.read.parquet(str(tmp_path / "o3")).where("decodable").count() == len(window_keys)
