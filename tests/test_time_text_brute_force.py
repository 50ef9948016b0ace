"""The time-text parser against a plain Python reading of the same rules.

The texts are generated here from a seeded random grammar (made up for the test):
valid shapes, impossible dates and times, wrong separators, long fractions,
offsets and stray spaces.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from tripsmith.functions import parse_time_text

SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?")


def expected(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = SHAPE.fullmatch(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        base = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    fraction = (m.group(7) or ".")[1:7].ljust(6, "0")
    base += dt.timedelta(microseconds=int(fraction))
    offset = m.group(8)
    if offset and offset != "Z":
        sign = -1 if offset[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6]))
    return base


def generate(n: int, seed: int = 7) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice(["2023", "2024", "1999", "0000", "23"])
        mo = rnd.choice(["01", "02", "12", "13", "00", "1"])
        d = rnd.choice(["01", "28", "29", "30", "31", "32"])
        h = rnd.choice(["00", "09", "23", "24", "7"])
        mi = rnd.choice(["00", "30", "59", "60"])
        s = rnd.choice(["00", "45", "59", "60"])
        sep = rnd.choice([" ", "T", " ", "T", "_", "  "])
        frac = rnd.choice(["", "", ".5", ".123", ".000", ".123456", ".1234567", "."])
        off = rnd.choice(["", "", "Z", "+02:00", "-05:00", "+18:00", "+19:00", "-00:30", "+2:00"])
        pad_l = rnd.choice(["", "", " ", "   "])
        pad_r = rnd.choice(["", "", " ", "  "])
        out.append(f"{pad_l}{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{off}{pad_r}")
    return out + ["", "bad", "NULL", "00/00/0000 00:00", "2023-01-01", "2023-01-01 10:00"]


def test_parser_matches_plain_reading(spark):
    texts = generate(600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_time_text("t").alias("p")).collect()}
    mismatches = [(texts[i], got[i], expected(texts[i])) for i in range(len(texts)) if got[i] != expected(texts[i])]
    assert not mismatches, mismatches[:10]


def test_offset_before_a_line_feed_is_never_read_as_local_time(spark):
    # invented text: an offset, then a line feed that trimming spaces leaves in place
    row = spark.createDataFrame([("2023-01-02 10:00:00+02:00\n",)], "t string")
    assert row.select(parse_time_text("t")).first()[0] is None
