"""Records with line breaks in quotes, for every way to cut the files."""

from __future__ import annotations

import os
import random

import pytest

from regilake.sources.multiline import multiline_records

NAMES = ["a", "b", "c"]


def _plain(data: bytes):
    """Records by a walk over the characters of the file."""
    found, field, fields, inside, quoted = [], "", [], False, False
    text, line, first, record, blank = data.decode("latin-1"), 1, 1, 1, True
    text += "" if text.endswith("\n") and text.count('"') % 2 == 0 else "\n"
    i = 0
    while i < len(text):
        char = text[i]
        if inside and char == '"' and text[i + 1 : i + 2] == '"':
            field, i = field + char, i + 1
        elif char == '"':
            inside, blank = not inside, False
        elif char == ";" and not inside:
            fields, field, blank = [*fields, field], "", False
        elif char == "\n" and not inside:
            if not blank:
                fields = [*fields, field]
                found.append((record, first, *[fields[k] if k < len(fields) else None for k in range(3)]))
            record, first, fields, field, blank = record + 1, line + 1, [], "", True
        else:
            field, blank = field + char, False
        line += char == "\n"
        i += 1
    return found


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    root = tmp_path_factory.mktemp("two words é")
    rng = random.Random(6)
    pieces = ["", "x", "\n", '""', ";", "\n\n", "é", "a b", '"";\n""']
    contents = {"one.csv": b'"a\nb";"c";""\n', "none.csv": b"", "breaks.csv": b'"\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n\n";"x"',
                "blank.csv": b'\n"a"\n\n"b";"c";"d";"e"\nplain;;\n'}
    for k in range(6):
        rows = [";".join('"' + "".join(rng.choices(pieces, k=rng.randint(0, 4))) + '"' for _ in range(rng.randint(1, 5)))
                for _ in range(rng.randint(1, 25))]
        contents[f"sub/{k}.csv"] = ("\n".join(rows) + rng.choice(["", "\n"])).encode("latin-1")
    for name, data in contents.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(data)
    return str(root), contents


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 64, 1 << 24])
def test_equals_a_walk_over_the_file(spark, files, chunk_bytes):
    root, contents = files
    got = {}
    for row in multiline_records(spark, root, NAMES, chunk_bytes).collect():
        got.setdefault(row.path.split("two words é")[1].split("/", 1)[1], []).append(tuple(row)[1:])
    assert {k: sorted(v) for k, v in got.items()} == {k: _plain(v) for k, v in contents.items() if v}


def test_equals_the_multi_line_reader(spark, files):
    root, _ = files
    reader = spark.read.schema("a string, b string, c string").option("sep", ";").option("escape", '"').option("encoding", "ISO-8859-1")
    want = reader.option("multiLine", True).option("emptyValue", "").option("nullValue", "\x01").csv(f"{root}/sub")
    got = multiline_records(spark, f"{root}/sub", NAMES, 16).select(*NAMES)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
