"""Shards, URL rules and web archives."""

import base64
import glob
import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kiln.llm import sharding, url_rules, warc


def test_shards_have_equal_bytes_and_gapless_places(spark, odd_docs, odd_rows, tmp_path):
    rows = [(n, "x" * (n % 50)) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.shard_documents(docs, str(tmp_path / "map"), shards=5).collect()
    sizes, places, grown = Counter(), defaultdict(list), Counter()
    for row in placed:
        sizes[row["shard"]] += row["size"]
        grown[row["next_shard"]] += row["size"]
        places[row["shard"]].append(row["position"])
        assert row["next_shard"] in (row["shard"], 5)
    assert len(sizes) == 5 and len(grown) == 6
    assert max(sizes.values()) - min(sizes.values()) <= 60
    assert max(grown.values()) < 1.2 * min(grown.values())
    assert all(sorted(found) == list(range(len(found))) for found in places.values())

    odd = sharding.shard_documents(odd_docs, str(tmp_path / "odd"), shards=3).collect()
    assert sorted((str(r["id"]), r["size"]) for r in odd) == sorted((str(i), len((t or "").encode()) + 1) for i, t in odd_rows)


def test_shards_without_documents(no_docs, tmp_path):
    assert sharding.shard_documents(no_docs, str(tmp_path / "map")).count() == 0


def fitting(url, rules):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    found = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, *(max(found)[2:] if found else (None, "allow"))


def test_longest_rule_wins_for_hosts_and_subdomains(spark):
    chance = random.Random(1)

    def host():
        return ".".join(chance.choice(["a", "b", "c", "a-b"]) for _ in range(chance.randint(1, 4)))

    def path():
        return "/" + "/".join(chance.choice("pq") for _ in range(chance.randint(0, 3)))

    rules = [(h, p, chance.choice(["allow", "block"])) for h, p in {(host(), path()) for _ in range(50)}]
    urls = [(n, f"http://{chance.choice([host(), host().upper()])}{path()}?q#f") for n in range(800)]
    urls += [(n, "https://a.b.c/p/q") for n in range(1000, 1800)]
    urls += [(None, None), (1, "no scheme/p"), (2, ""), (3, "http://"), (3, "http://"), (4, "x://a\n.b/p")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    odd_rules = [(None, "/", "block"), ("", "/", "block"), ("a", None, "block"), ("a", "/", None)]
    table = spark.createDataFrame([*rules, *odd_rules], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table, ranges=7).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, *fitting(url, rules))) for i, url in urls)
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert url_rules.judge_urls(pages, table.limit(0)).where("rule is null").count() == len(urls)


def test_archives_give_back_every_page_in_any_split(spark, tmp_path):
    chance = random.Random(4)
    # A payload that holds gzip signatures and a record's first line, to mislead a reader.
    trap = "WARC/1.1\r\n\x1f\ufffd\x08" * 50
    texts = ["", None, "same", "same", "same", trap, *("".join(chance.choices("abc<>\r\n é", k=4000)) for _ in range(40))]
    rows = [(n, f"http://a/{n}\r\nX: y", text) for n, text in enumerate(texts)]
    rows += [(None, None, "same"), (9, None, "nine"), (9, None, "nine")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(pages, f"file://{tmp_path}/archives")
    assert archives.agg({"records": "sum"}).first()[0] == len(rows)

    first = {}
    for n, _, text in rows:
        if n is not None:
            first[text or ""] = min(n, first.get(text or "", n))
    wanted = []
    for n, _, text in rows:
        payload = (text or "").encode()
        refers = None if n == first[text or ""] else str(first[text or ""])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        wanted.append(str((None if n is None else str(n), len(payload), digest, refers, None if refers else payload)))
    for split_bytes in (300, 1 << 20):
        found = warc.read_archives(archives, split_bytes).collect()
        assert all(r["intact"] for r in found)
        columns = ("id", "payload_bytes", "payload_digest", "refers_to")
        got = [str((*(r[c] for c in columns), None if r["payload"] is None else bytes(r["payload"]))) for r in found]
        assert sorted(got) == sorted(wanted)

    # Damage to one record costs that record only.
    path = sorted(glob.glob(f"{tmp_path}/archives/*.warc.gz"))[0]
    with open(path, "rb") as file:
        data = bytearray(file.read())
    data[40:60] = b"\0" * 20
    with open(f"{tmp_path}/damaged.warc.gz", "wb") as file:
        file.write(data)
    whole = spark.createDataFrame([(path, len(data))], "path string, bytes long")
    damaged = spark.createDataFrame([(f"{tmp_path}/damaged.warc.gz", len(data))], "path string, bytes long")
    assert warc.read_archives(damaged).count() == warc.read_archives(whole).count() - 1


def test_foreign_archives_are_read_by_many_tasks(spark, tmp_path):
    # Made-up records as other crawlers write them.
    http = b"HTTP/1.1 200 OK\r\ncontent-length: 4\r\n\r\npage"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n",
        b"WARC/1.0\r\nwarc-type:request\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/http;msgtype=request\r\n"
        b"Content-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: application/http; msgtype=response\r\n"
        b"Content-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n",
    ]
    data = b"".join(map(gzip.compress, records * 20))
    with open(f"{tmp_path}/other.warc.gz", "wb") as file:
        file.write(data)
    archive = spark.createDataFrame([(f"{tmp_path}/other.warc.gz", len(data))], "path string, bytes long")
    found = warc.read_archives(archive, split_bytes=1000)
    kinds = {(r["record_type"], r["id"], r["payload_bytes"], bytes(r["payload"]), r["intact"]) for r in found.collect()}
    assert kinds == {("warcinfo", None, 5, b"a: b\n", None), ("request", "urn:uuid:1", 0, b"", None), ("response", "urn:uuid:2", 4, b"page", None)}
    assert found.count() == 60 and found.select(F.spark_partition_id()).distinct().count() > 1


def test_archives_without_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/none")).count() == 0
