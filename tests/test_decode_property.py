"""Balance message decoding against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.sources.topics import with_reason

INT64 = 2 ** 63


def python_reason(raw: bytes | None) -> str:
    if raw is None or len(raw) == 0:
        return "null_value"

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=no_repeats)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("id"), str):
        return "bad_id"
    if not isinstance(obj.get("name"), str):
        return "bad_name"
    bal = obj.get("balance")
    if not isinstance(bal, int) or isinstance(bal, bool) or not -INT64 <= bal < INT64:
        return "bad_balance"
    return "ok"


def _field(rng: random.Random, name: str) -> str | None:
    choices = {
        "id": ['"1001"', '"é名"', "1001", "null", '""'],
        "name": ['"zhangsan"', '"a,b"', '"名字"', "7", "null", "true"],
        "balance": ["5", "-7", "0", "5.0", "1e3", '"5"', "null", str(INT64 - 1), str(INT64), str(-INT64),
                    str(-INT64 - 1), "99999999999999999999", "true"],
    }[name]
    if rng.random() < 0.1:
        return None
    return rng.choice(choices)


def _message(rng: random.Random) -> bytes | None:
    kind = rng.random()
    if kind < 0.05:
        return None
    if kind < 0.1:
        return b""
    if kind < 0.15:
        return rng.choice([b"plain words", b"[1, 2]", b'"text"', b"42", b'{"id":"1","name":"a","bal'])
    fields = [(k, v) for k in ("id", "name", "balance") if (v := _field(rng, k)) is not None]
    if rng.random() < 0.3:
        fields.append(("channel", '"app"'))
    if rng.random() < 0.05 and fields:
        fields.append(fields[0])
    rng.shuffle(fields)
    sep = rng.choice([",", ", ", " ,\t"])
    body = sep.join(f'"{k}"{rng.choice([":", " : "])}{v}' for k, v in fields)
    return (rng.choice(["", " ", "\n"]) + "{" + body + "}" + rng.choice(["", " "])).encode("utf-8")


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=1_000_000))
def test_reasons_match_python_rules(spark, seed):
    rng = random.Random(seed)
    values = [_message(rng) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset BIGINT, value BINARY")
    got = {r["offset"]: r["reason"] for r in with_reason(df).select("offset", "reason").collect()}
    for i, v in enumerate(values):
        assert got[i] == python_reason(v), (v, got[i])
