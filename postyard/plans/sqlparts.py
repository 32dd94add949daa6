"""SQL fragments shared by the DuckDB statements of the queries (views are named after
the landed tables)."""

from __future__ import annotations

from postyard.functions.text import SEARCH_TERMS


def _ci(term: str) -> str:
    """RE2 pattern for ``term`` matching ASCII case only (``(?i)`` in RE2 folds Unicode)."""
    out = []
    for ch in term:
        if ch.isalpha():
            out.append(f"[{ch.upper()}{ch.lower()}]")
        elif ch == ".":
            out.append(r"\.")
        else:
            out.append(ch)
    return "".join(out)


def term_pattern(term: str) -> str:
    left = "" if not term[0].isalnum() else "(^|[^A-Za-z0-9_])"
    return f"{left}{_ci(term)}([^A-Za-z0-9_]|$)"


def term_hit(text: str, term: str) -> str:
    return f"coalesce(regexp_matches({text}, '{term_pattern(term)}'), false)"


def any_term(text: str = "text") -> str:
    return "(" + " OR ".join(term_hit(text, t) for t in SEARCH_TERMS) + ")"


def matched_terms(text: str = "text") -> str:
    cases = ", ".join(f"CASE WHEN {term_hit(text, t)} THEN '{t}' END" for t in SEARCH_TERMS)
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


def digit_id(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,19}}') THEN try_cast({col} AS BIGINT) END"


def iso_utc(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f"(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)') THEN try_cast({col} AS TIMESTAMPTZ) END")


STRIP_NON_ASCII = "regexp_replace({0}, '[^\\x00-\\x7F]', '', 'g')"

JSON_STRIP_NON_ASCII = ("regexp_replace(regexp_replace({0}, "
                        "'\\\\u(00[89A-Fa-f][0-9A-Fa-f]|0[1-9A-Fa-f][0-9A-Fa-f]{{2}}|[1-9A-Fa-f][0-9A-Fa-f]{{3}})', '', 'g'), "
                        "'[^\\x00-\\x7F]', '', 'g')")


def strip_non_ascii(col: str) -> str:
    return STRIP_NON_ASCII.format(col)


def json_strip_non_ascii(col: str) -> str:
    return JSON_STRIP_NON_ASCII.format(col)


def json_cursor(details: str = "details") -> str:
    """``newest_id`` of a payload as BIGINT: digit text or a JSON integer."""
    return (f"CASE WHEN json_valid({details}) AND json_type({details}) = 'OBJECT' THEN CASE "
            f"WHEN json_type({details}, '$.newest_id') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract({details}, '$.newest_id')::VARCHAR AS BIGINT) "
            f"WHEN json_type({details}, '$.newest_id') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({details}, '$.newest_id'), '[0-9]{{1,19}}') "
            f"THEN try_cast(json_extract_string({details}, '$.newest_id') AS BIGINT) END END")


def json_int(details: str, key: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN json_valid({details}) AND json_type({details}) = 'OBJECT' "
            f"AND json_type({details}, '$.{key}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract({details}, '$.{key}')::VARCHAR AS {sql_type}) END")


def json_text(details: str, key: str) -> str:
    return (f"CASE WHEN json_valid({details}) AND json_type({details}) = 'OBJECT' "
            f"AND json_type({details}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({details}, '$.{key}') END")


def saved_cursor(job_type: str = "getTweets") -> str:
    """Scalar subquery: cursor of the highest-id row of ``job_type`` that has one."""
    return (f"(SELECT arg_max(c, id) FROM (SELECT id, {json_cursor()} AS c FROM jobs "
            f"WHERE type = '{job_type}') WHERE c IS NOT NULL)")


LATEST_COPY = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) = 1"

HANDLE_PREFIX_RE = r"^(www\.)?(Twitter\.com/)?(https://www\.)?(https://)?(http://)?(@)?(/)?(\.)?(:)?"


def username(handle: str = "handle") -> str:
    return f"regexp_replace({handle}, '{HANDLE_PREFIX_RE}', '')"


def reason(u: str = "username") -> str:
    return (f"CASE WHEN {u} IS NULL OR {u} = '' THEN 'empty' "
            f"WHEN contains({u}, 'Twitter') OR contains({u}, 'Admin') THEN 'reserved' "
            f"WHEN NOT regexp_full_match({u}, '[A-Za-z0-9_]+') THEN 'charset' "
            f"WHEN length({u}) < 4 OR length({u}) > 15 THEN 'length' END")


CLASSIFIED = (f"classified AS (SELECT *, CASE WHEN reason IS NULL THEN lower(username) END AS lookup_key "
              f"FROM (SELECT *, {reason()} AS reason FROM (SELECT *, {username()} AS username FROM handle_sources)))")

ENTRIES = ("entries AS (SELECT reply_id, requested_at, unnest(data, recursive := false) AS e FROM lookup_replies "
           "WHERE data IS NOT NULL)")

FOUND = ("found AS (SELECT lower(e.username) AS lookup_key, e.id AS id, e.username AS username FROM entries "
         "WHERE e.username IS NOT NULL "
         "QUALIFY row_number() OVER (PARTITION BY lower(e.username) ORDER BY requested_at DESC, reply_id DESC) = 1)")

FAILED = ("failed AS (SELECT DISTINCT lower(x.value) AS lookup_key FROM "
          "(SELECT unnest(errors) AS x FROM lookup_replies WHERE errors IS NOT NULL) "
          "WHERE x.value IS NOT NULL AND lower(x.value) NOT IN "
          "(SELECT lower(e.username) FROM entries WHERE e.username IS NOT NULL))")
