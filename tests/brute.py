"""Plain-Python versions of the register rules, used as independent checks."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
FOREIGN = re.compile(r"\+?0*23")
COMPANY_FIELDS = ("cnpj", "razao_social", "natureza_juridica", "qualificacao_responsavel",
                  "capital_social", "cod_porte")
PARTNER_FIELDS = ("cnpj", "tipo_socio", "nome_socio", "documento_socio", "codigo_qualificacao_socio")


def split_fields(line: str) -> list[tuple[str, bool]]:
    """(value, was_quoted) per field: ';' outside quotes, '""' inside quotes."""
    fields, cur, quoted, in_quotes, at_start = [], [], False, False, True
    i = 0
    while i < len(line):
        ch = line[i]
        if at_start and ch == '"':
            quoted, in_quotes, at_start = True, True, False
        elif in_quotes:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == ";":
            fields.append(("".join(cur), quoted))
            cur, quoted, at_start = [], False, True
        else:
            if not quoted:
                cur.append(ch)
            at_start = False
        i += 1
    fields.append(("".join(cur), quoted))
    return fields


def decode(raw: bytes) -> str:
    s = raw.decode("latin-1")
    return s[:-1] if s.endswith("\r") else s


def text_record(line: str, width: int) -> list[str | None]:
    """Fields as text: quoted empty is '', unquoted empty or missing is None."""
    f = split_fields(line)
    out = []
    for i in range(width):
        if i >= len(f):
            out.append(None)
        else:
            v, q = f[i]
            out.append(v if (v != "" or q) else None)
    return out


def to_int(v):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def capital_text_ok(v):
    return v is not None and DEC.fullmatch(v.replace(",", ".")) is not None


def to_float32(v):
    return float(np.float32(v.replace(",", "."))) if capital_text_ok(v) else None


def to_decimal(v):
    if not capital_text_ok(v):
        return None
    d = Decimal(v.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def typed_record(line: str, fields) -> dict:
    vals = [v if v != "" else None for v in text_record(line, len(fields))]
    rec = dict(zip(fields, vals))
    for k in ("natureza_juridica", "qualificacao_responsavel", "tipo_socio"):
        if k in rec:
            rec[k] = to_int(rec[k])
    if "capital_social" in rec:
        rec["capital_social"] = to_float32(rec["capital_social"])
    return rec


def is_foreign(code) -> bool:
    return code is not None and FOREIGN.fullmatch(code.strip(" ")) is not None


def zip_lines(content: bytes):
    """(member, linha, bytes) of every physical line of every file member."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    for info in zf.infolist():
        if info.is_dir():
            continue
        data = zf.read(info)
        parts = data.split(b"\n")
        if parts and parts[-1] == b"":
            parts.pop()
        for i, line in enumerate(parts):
            yield info.filename, i + 1, line


ARCHIVE = re.compile(r"(?:^|/)([0-9]{4}-[0-9]{2})/(Empresas|Socios)([0-9]+)\.zip$")


def archive_key(path: str):
    m = ARCHIVE.search(path)
    if not m:
        return None
    ds = {"Empresas": "empresas", "Socios": "socios"}[m.group(2)]
    return ds, dt.date.fromisoformat(m.group(1) + "-01"), int(m.group(3))


def profile(companies: list[dict], partners: list[dict]) -> list[tuple]:
    """(month, cnpj, qtde, foreign, target) per company row."""
    docs, foreign = defaultdict(set), defaultdict(bool)
    for p in partners:
        if p["cnpj"] is None:
            continue
        k = (p["data_arquivo"], p["cnpj"])
        if p["documento_socio"] is not None:
            docs[k].add(p["documento_socio"])
        foreign[k] = foreign[k] or is_foreign(p["codigo_qualificacao_socio"])
    out = []
    for c in companies:
        k = (c["data_arquivo"], c["cnpj"])
        n = len(docs.get(k, ())) if c["cnpj"] is not None else 0
        f = foreign.get(k, False) if c["cnpj"] is not None else False
        out.append((c["data_arquivo"], c["cnpj"], n, f, c["cod_porte"] == "03" and n > 1))
    return out
