"""The command that follows a topic resumes where it stopped. Messages are made up."""

from gustline.__main__ import main
from tests.test_edge_values import _messages

BODY = '{"city":"a","province":"p","temperature":%d.0,"humidity":1,"wind_speed":1.0,"timestamp":%d}'


def test_follow_carries_on_after_a_stop(spark, tmp_path):
    topic, sink, progress = (str(tmp_path / n) for n in ("topic", "sink", "progress"))
    for i in range(2):
        _messages(spark, [BODY % (i, 1748822400 + 60 * i)]).write.mode("append").parquet(topic)
        main(["follow", topic, "--out", sink, "--checkpoint", progress, "--caught-up"])
        assert sorted(r.avg_temp for r in spark.read.parquet(sink).collect()) == [0.0, 1.0][:i + 1]
