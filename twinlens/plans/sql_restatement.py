"""Helpers that write DuckDB SQL fragments for the SQL restatements kept
beside each job.  The fragments restate the jobs' rules independently of
Spark: tokenising, stop-word removal, key hashing and vector parsing.
"""

from __future__ import annotations

from twinlens.functions.stopwords import ENGLISH_STOP_WORDS

# ASCII whitespace for RE2 (DuckDB's regex engine): space, tab, newline,
# vertical tab, form feed, carriage return.
WS = r"[ \t\n\v\f\r]"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NON_FINITE = r"[+-]?(NaN|Infinity)"


def key_hash(expr: str) -> str:
    return f"(('0x' || substr(md5('42:' || CAST({expr} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def tokens(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN regexp_replace({expr}, '{WS}+$', '') = '' AND {expr} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace(lower({expr}), '{WS}+$', ''), '{WS}') END)"
    )


def stop_word_list() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def without_stop_words(list_expr: str) -> str:
    return f"list_filter({list_expr}, lambda t: NOT list_contains({stop_word_list()}, lower(t)))"


def space_tokens(expr: str) -> str:
    return (
        f"(CASE WHEN rtrim({expr}, ' ') = '' AND {expr} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END)"
    )


def vector_pieces(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '(  )+$', '')"
    return f"(CASE WHEN {trimmed} = '' AND {expr} <> '' THEN []::VARCHAR[] ELSE string_split({trimmed}, '  ') END)"


def classified_vector_lines(table: str, fields: tuple[str, ...], marker: str, width_table: str | None = None) -> str:
    """SELECT of every non-header line: line_id, line, reason (null when
    accepted), typed fields.  The width is the most common vec1 width among
    data lines of ``width_table`` (default: the same table)."""
    n = len(fields)
    i1, i2 = fields.index("vec1") + 1, fields.index("vec2") + 1
    width_source = width_table or table

    def split_cte(name: str, src: str) -> str:
        return (
            f"{name} AS (SELECT line_id, line, string_split(line, ',') AS f, "
            f"list_contains(string_split(line, ','), '{marker}') AS hdr, "
            f"len(string_split(line, ',')) = {n} AS ok FROM {src})"
        )

    p = f"list_concat(p1, p2)"
    keys = ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(fields) if name not in ("vec1", "vec2"))
    return (
        f"WITH {split_cte('s', table)}, {split_cte('ws', width_source)}, "
        f"w AS (SELECT len({vector_pieces(f'f[{i1}]')}) AS w, count(*) AS n FROM ws WHERE NOT hdr AND ok "
        f"GROUP BY 1 ORDER BY n DESC, w ASC LIMIT 1), "
        f"c AS (SELECT *, CASE WHEN ok THEN {vector_pieces(f'f[{i1}]')} END AS p1, "
        f"CASE WHEN ok THEN {vector_pieces(f'f[{i2}]')} END AS p2 FROM s WHERE NOT hdr), "
        f"r AS (SELECT *, CASE WHEN NOT ok THEN 'field_count' "
        f"WHEN coalesce(list_bool_or(list_transform({p}, lambda x: NOT (regexp_full_match(x, '{DECIMAL}') "
        f"OR regexp_full_match(x, '{NON_FINITE}')))), false) THEN 'bad_number' "
        f"WHEN coalesce(list_bool_or(list_transform({p}, lambda x: regexp_full_match(x, '{NON_FINITE}') "
        f"OR coalesce(isinf(TRY_CAST(x AS DOUBLE)), false))), false) THEN 'not_finite' "
        f"WHEN len(p1) <> (SELECT w FROM w) OR len(p2) <> (SELECT w FROM w) THEN 'width' END AS reason "
        f"FROM c) "
        f"SELECT line_id, line, reason, {keys}, "
        f"CASE WHEN reason IS NULL THEN list_transform(p1, lambda x: CAST(x AS DOUBLE)) END AS vec1, "
        f"CASE WHEN reason IS NULL THEN list_transform(p2, lambda x: CAST(x AS DOUBLE)) END AS vec2 FROM r"
    )


# MurmurHash3 x86-32 constants (the published algorithm's multipliers and
# addend) and the seed used for term hashing.
_C1, _C2 = 3432918353, 461845907  # 0xcc9e2d51, 0x1b873593
_ADD = 3864292196  # 0xe6546b64
_F1, _F2 = 2246822507, 3266489909  # 0x85ebca6b, 0xc2b2ae35
_MASK = 4294967295
HASH_SEED = 42


def _mul(a: str, c: int) -> str:
    return f"((({a}) * {c}::UBIGINT) & {_MASK})"


def _rotl(a: str, r: int) -> str:
    return f"(((({a}) << {r}) | (({a}) >> {32 - r})) & {_MASK})"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


def term_bucket(token: str, num_buckets: int = 500_000) -> str:
    """SQL for the non-negative remainder of signed MurmurHash3 x86-32 (seed
    42) of the token's UTF-8 bytes, by ``num_buckets``."""
    hx = f"hex(encode({token}))"
    n = f"(octet_length(encode({token})))"

    def byte(i: str) -> str:
        return f"('0x' || substr({hx}, 2 * ({i}) + 1, 2))::UBIGINT"

    block = (
        f"({byte('4 * b')} | ({byte('4 * b + 1')} << 8) | ({byte('4 * b + 2')} << 16) | ({byte('4 * b + 3')} << 24))"
    )
    blocks = f"list_transform(range({n} // 4), lambda b: {block})"
    body = (
        f"list_reduce({blocks}, lambda h, k: ("
        f"({_mul(_rotl(f'xor(h, {_mix_k('k')})', 13), 5)} + {_ADD}) & {_MASK}), {HASH_SEED}::UBIGINT)"
    )
    tail_k = (
        f"(CASE WHEN {n} % 4 >= 1 THEN {byte(f'{n} - {n} % 4')} ELSE 0::UBIGINT END"
        f" | CASE WHEN {n} % 4 >= 2 THEN {byte(f'{n} - {n} % 4 + 1')} << 8 ELSE 0::UBIGINT END"
        f" | CASE WHEN {n} % 4 >= 3 THEN {byte(f'{n} - {n} % 4 + 2')} << 16 ELSE 0::UBIGINT END)"
    )
    with_tail = f"xor(coalesce({body}, {HASH_SEED}::UBIGINT), CASE WHEN {n} % 4 > 0 THEN {_mix_k(tail_k)} ELSE 0::UBIGINT END)"
    h = f"xor({with_tail}, {n}::UBIGINT)"
    h = f"xor({h}, ({h}) >> 16)"
    h = _mul(h, _F1)
    h = f"xor({h}, ({h}) >> 13)"
    h = _mul(h, _F2)
    h = f"xor({h}, ({h}) >> 16)"
    signed = f"(CASE WHEN ({h}) >= 2147483648 THEN ({h})::BIGINT - 4294967296 ELSE ({h})::BIGINT END)"
    return f"((({signed}) % {num_buckets}) + {num_buckets}) % {num_buckets}"
