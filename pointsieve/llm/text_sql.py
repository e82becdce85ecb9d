"""SQL expression builders for text. All expressions run in time linear in the text length."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    The optimizer may inline a plain column into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def sanitize_utf8(text: str) -> str:
    """Return SQL that makes ``text`` safe for Python: null becomes empty, invalid UTF-8 U+FFFD."""
    return f"make_valid_utf8(coalesce({text}, ''))"


def words(text: str) -> str:
    """Return SQL that splits ``text`` on ASCII whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {sql_string_literal(WORD_PATTERN)}, 0)"


def replace_spans(data: str, spans: str, replacement: str = "''") -> str:
    """Return SQL that replaces each of ``spans`` in the binary ``data`` with ``replacement``.

    ``spans`` is an array of sorted, non-overlapping byte ranges with ``start`` and ``end`` fields.
    ``replacement`` may refer to the current range as ``span``.
    """
    previous_end = f"coalesce(get({spans}, place - 1).end, 0)"
    prefix = f"substring(whole, {previous_end} + 1, span.start - {previous_end})"
    parts = f"transform({spans}, (span, place) -> CAST({prefix} AS string) || {replacement})"
    suffix = f"substring(whole, coalesce(try_element_at({spans}, -1).end, 0) + 1)"
    return sql_let(
        "whole", data, f"concat(CAST(concat_ws('', {parts}) AS binary), {suffix})"
    )
