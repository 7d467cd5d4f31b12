"""Text parsing in Spark against plain-Python statements of the same rules."""

import datetime as dt
import random
import re

from airlens.functions.parsing import parse_date, parse_number, text_int


def python_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def python_year(text):
    if text is None:
        return None
    part = text[:4]
    return int(part) if re.fullmatch(r"[0-9]+", part) else None


def test_parsers_agree_with_plain_python(spark):
    rng = random.Random(17)
    pieces = ["0", "1", "7", "9", "31", ".", "+", "-", " ", "e", "n/a", "NaN", "d", "Infinity", "\t"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(1500)]
    for _ in range(500):
        y, m, d = rng.randint(1999, 2017), rng.randint(0, 13), rng.randint(0, 32)
        layout = rng.choice(["{y:04d}-{m:02d}-{d:02d}", "{m:02d}/{d:02d}/{y:04d}", "{y:04d}/{m:02d}/{d:02d}",
                             "{y:04d}-{m:02d}-{d:02d} 00:00:00", "{y:04d}-{m}-{d}"])
        texts.append(layout.format(y=y, m=m, d=d))
    texts.append(None)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_number("t").alias("n"), parse_date("t").alias("d"),
                    text_int("t", 1, 4).alias("y")).collect()
    for r in got:
        assert r.n == python_number(r.t), r.t
        assert r.d == python_date(r.t), r.t
        assert r.y == python_year(r.t), r.t
