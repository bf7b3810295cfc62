"""ZIP and loose-file deliveries, and the streaming ingest, against the batch build."""

import datetime as dt
import zipfile

from pyspark.sql import functions as F

from fixture import GOLDEN_FILES, feed_lines
from givenstats.plans.build import build_star_schema
from givenstats.scratch import fresh_dir
from givenstats.sources.archives import read_delivery, read_delivery_lines, undecoded_lines, with_arrival
from givenstats.streaming import FeedIngest, feed_line_stream


def write_delivery(folder):
    national = zipfile.ZipFile(f"{folder}/names.zip", "w", zipfile.ZIP_DEFLATED)
    state = zipfile.ZipFile(f"{folder}/namesbystate.zip", "w", zipfile.ZIP_DEFLATED)
    for member, lines in GOLDEN_FILES.items():
        target = national if member.startswith("yob") else state
        target.writestr(member, "".join(line + "\r\n" for line in lines))
    for archive in (national, state):
        archive.writestr("notes.pdf", "%PDF-1.4\nnot, a, feed\n")  # made-up documentation member
        archive.close()
    with open(f"{folder}/yob2002.txt", "w") as loose:
        loose.write("Ada,F,3\r\n")


def test_zip_delivery_reads_like_the_lines(spark, tmp_path):
    write_delivery(tmp_path)
    lines = read_delivery_lines(spark, str(tmp_path))
    got = sorted((r.member, r.line_no, r.line) for r in lines.collect())
    assert all(not r[0].endswith(".pdf") for r in got)
    assert ("yob2002.txt", 1, "Ada,F,3\r") in got
    schema = build_star_schema(with_arrival(lines))
    facts = schema.registries.collect()
    assert len(facts) == 17 and sum(r.total for r in facts) == 149


def test_lines_in_another_encoding_are_set_aside_unaltered(spark, tmp_path):
    # A made-up delivery with a name in ISO-8859-1, one in UTF-8, and a byte sequence that is neither.
    with zipfile.ZipFile(tmp_path / "names.zip", "w") as archive:
        archive.writestr("2017/", "")
        archive.writestr("2017/yob2017.txt", b"Zo\xeb,F,5\r\n\nZo\xc3\xab,F,6\nAda,F,7")
        archive.writestr("2017/more/CA.TXT", b"CA,F,2017,Zo\xed\xa0\x80,5\n")
        archive.writestr("2017/notes.pdf", b"\xff")
    delivery = read_delivery(spark, str(tmp_path))
    aside = sorted(map(tuple, undecoded_lines(delivery).collect()))
    assert aside == [("CA.TXT", "state", 1, b"CA,F,2017,Zo\xed\xa0\x80,5".hex().upper()), ("yob2017.txt", "national", 1, b"Zo\xeb,F,5\r".hex().upper())]
    lines = read_delivery_lines(spark, str(tmp_path))
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(2, ""), (3, "Zoë,F,6"), (4, "Ada,F,7")]
    built = build_star_schema(with_arrival(lines))
    assert sorted((r.yob, r.total) for r in built.registries.collect()) == [(2017, 6), (2017, 7)]
    western = read_delivery_lines(spark, str(tmp_path), encoding="ISO-8859-1")
    assert {r.line for r in western.where("member = 'yob2017.txt' AND line_no = 1").collect()} == {"Zoë,F,5\r"}


def landed(spark, lines, landing, name):
    lines.write.parquet(f"{landing}/{name}")
    return feed_line_stream(spark, f"{landing}/*")


def facts(frame):
    return sorted(frame.collect(), key=str)


def test_stream_matches_batch_after_every_wave(spark):
    base = fresh_dir(spark, "test-stream")
    lines, landing = feed_lines(spark), f"{base}/landing"
    later = feed_lines(spark, {"yob2000_r2.txt": ["Ada,F,41", "Ada,F,41", "Ada,X,1"], "NV.TXT": [",F,2000,Ada,3"]})
    waves = [lines.where("member LIKE 'yob%'"), lines.where("member NOT LIKE 'yob%'"), lines.where("member = 'CA.TXT'").unionByName(later)]
    ingest, received = FeedIngest(root=f"{base}/ingest"), waves[0].limit(0)
    for i, wave in enumerate(waves):
        received = received.unionByName(wave)
        published = ingest.catch_up(landed(spark, wave, landing, f"wave-{i}"))
        built = build_star_schema(received)
        assert facts(published.registries) == facts(built.registries)
        assert facts(published.names.select("nm_code", "nm_label")) == facts(built.names.select("nm_code", "nm_label"))


def arrival(spark, day, files):
    return feed_lines(spark, files).withColumn("received_at", F.lit(dt.datetime(2017, 1, day)).cast("timestamp_ntz"))


def changes(ingest, spark):
    return sorted(((r.received_at.day, r.nm_label, r.sex_code, r.yob, r.old_residual, r.new_residual) for r in ingest.residual_changes(spark).collect()))


def test_each_arrival_tells_what_it_changes(spark):
    base = fresh_dir(spark, "test-changes")
    arrivals = [
        arrival(spark, 1, {"yob2000.txt": ["Ada,F,40", "Bea,F,9", "Cy,M,5"]}),
        arrival(spark, 2, {"CA.TXT": ["CA,F,2000,Ada,25", "CA,F,2001,Ada,3", "CA,M,2000,Cy,5"]}),
        arrival(spark, 3, {"yob2000_b.txt": ["Ada,F,30", "Ada,F,30"], "yob2001.txt": ["Ada,F,3"]}),
        arrival(spark, 4, {"NY.TXT": ["NY,F,2000,Ada,50", "NY,F,2000,Bea,0"]}),
    ]
    wanted = [
        (1, "Ada", "F", 2000, 0, 40),
        (1, "Bea", "F", 2000, 0, 9),
        (1, "Cy", "M", 2000, 0, 5),
        (2, "Ada", "F", 2000, 40, 15),
        (2, "Cy", "M", 2000, 5, 0),
        (3, "Ada", "F", 2000, 15, 25),
        (4, "Ada", "F", 2000, 25, 0),
    ]
    # One batch for each arrival, with a repeated delivery; then all arrivals in one batch; then an arrival in two batches.
    one = FeedIngest(root=f"{base}/one")
    for i, lines in enumerate([*arrivals, arrivals[1]]):
        one.start(landed(spark, lines, f"{base}/landing-one", f"a{i}")).awaitTermination()
    assert changes(one, spark) == wanted
    whole = FeedIngest(root=f"{base}/whole")
    everything = arrivals[0].unionByName(arrivals[1]).unionByName(arrivals[2]).unionByName(arrivals[3])
    whole.start(landed(spark, everything, f"{base}/landing-whole", "a")).awaitTermination()
    assert changes(whole, spark) == wanted
    split = FeedIngest(root=f"{base}/split")
    for i, lines in enumerate([everything.where("received_at < '2017-01-03' OR line LIKE '%30%' AND line_no = 10"), everything.where("received_at >= '2017-01-03'")]):
        split.start(landed(spark, lines, f"{base}/landing-split", f"a{i}")).awaitTermination()
    assert changes(split, spark) == wanted


def test_a_replayed_batch_changes_nothing(spark):
    ingest = FeedIngest(root=fresh_dir(spark, "test-replay"))
    first, second = arrival(spark, 1, {"yob2000.txt": ["Ada,F,40"]}), arrival(spark, 2, {"CA.TXT": ["CA,F,2000,Ada,25"]})
    for batch_id, lines in ((0, first), (1, second), (1, second)):
        ingest.process_batch(lines, batch_id)
    assert changes(ingest, spark) == [(1, "Ada", "F", 2000, 0, 40), (2, "Ada", "F", 2000, 40, 15)]
    assert sorted(r.total for r in ingest.publish(spark).registries.collect()) == [15, 25]
