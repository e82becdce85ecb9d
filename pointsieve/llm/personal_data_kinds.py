"""PII entity types: their candidate patterns and the labelers that vote on the matches.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching time
linear and stack depth constant on long runs of letters or digits. Votes are SQL expressions over a
candidate's ``value`` and the lowercased text ``before`` it: true is positive, false is negative,
and null abstains.
"""

from dataclasses import dataclass

from pointsieve.llm.text_sql import sql_let, sql_string_literal


@dataclass(frozen=True)
class EntityType:
    """A type of PII whose candidates are the leftmost, non-overlapping matches of ``pattern``.

    Only texts that match the cheaper ``trigger`` prefilter are searched. A candidate that satisfies
    the ``certain`` predicate is always reported; the rest are classified from the labelers' votes.
    """

    name: str
    trigger: str
    pattern: str
    certain: str = "false"
    shape: str = "NULL"
    checksum: str = "NULL"
    gazetteer: str = "NULL"
    context: str = "NULL"


LABELERS = ("shape", "checksum", "gazetteer", "context")

_DIGITS = "regexp_replace(value, '[^0-9]', '')"

# Gazetteers: short lists of common values, in English, German, French and Spanish.
_FIRST_NAMES = """Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Camille Carlos
    Carmen Catherine Charles Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma
    Francisco François George Hannah Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Lukas Manuel
    Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang"""
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo"
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
_CARD_ISSUERS = "4 5[1-5] 2[2-7] 3[0456789] 6011 62 64[4-9] 65"
_KEY_PREFIXES = (
    "AKIA ASIA AIza gh[oprsu]_ github_pat_ glpat- xox[abprs]- [sr]k_live_ sk- eyJ"
)

# Keywords that precede non-personal identifiers, such as order or version numbers.
_NON_PII_KEYWORDS = (
    "build commit checksum doi ean invoice isbn order ref release serial sku version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike_sql(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE {sql_string_literal(pattern)}"


def _vote_sql(positive: str, negative: str = "false") -> str:
    return f"CASE WHEN {negative} THEN false WHEN {positive} THEN true END"


def _context_vote_sql(
    positive_keywords: str, negative_keywords: str = _NON_PII_KEYWORDS
) -> str:
    """Vote true on a positive keyword in the last four words, false if the last is negative."""
    positive_pattern = rf"(?U)(?<!\p{{L}}){_regex_alternation(positive_keywords)}(?:\P{{L}}+\p{{L}}+){{0,3}}\P{{L}}*$"
    negative_pattern = (
        rf"\b{_regex_alternation(negative_keywords)}(?:\W+(?:id|no|nr|number))?\W*$"
    )
    return _vote_sql(
        _rlike_sql(positive_pattern, "before"), _rlike_sql(negative_pattern, "before")
    )


_LUHN_SUM = """aggregate(
    transform(regexp_extract_all(reverse(value), '[0-9]', 0), (digit, place) ->
        int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product % 10 + int(product >= 10))"""
_VALID_CARD = f"{_LUHN_SUM} % 10 = 0"
_VALID_PHONE = f"length({_DIGITS}) BETWEEN 9 AND 15"
_VALID_IP = _rlike_sql(
    r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?(?:\.|\z)){4}\z"
)
_VALID_IBAN = sql_let(
    "compact",
    "replace(value, ' ')",
    """aggregate(regexp_extract_all(substring(compact, 5) || left(compact, 4), '.', 0), 0,
        (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1""",
)

_PHONE_CUES = _context_vote_sql(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_MAIL_CUES = _context_vote_sql("contact correo courriel email kontakt mail reach write")
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_TITLES = r"(?:Dr|Frau|Herr|Miss|Mlle|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? "
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

ENTITY_TYPES = (
    EntityType(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        shape=_rlike_sql(r"\.[A-Za-z]{2,24}$"),
        gazetteer=_vote_sql(_rlike_sql(f"(?i)@{_regex_alternation(_MAIL_PROVIDERS)}")),
        context=_MAIL_CUES,
    ),
    EntityType(
        "ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=_VALID_IP,
        shape=_VALID_IP,
        context=_vote_sql("false", f"NOT ({_context_vote_sql('ip')})"),
    ),
    EntityType(
        "card",
        trigger="[0-9]",
        # Match only complete runs of 12 to 19 digits. Other numbers are far more common and never cards.
        pattern=r"[0-9](?<![0-9]{2}|[0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        certain=_VALID_CARD,
        shape=_vote_sql(_rlike_sql(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$")),
        checksum=_VALID_CARD,
        gazetteer=_rlike_sql("^" + _regex_alternation(_CARD_ISSUERS)),
        context=_context_vote_sql(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
    ),
    EntityType(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=_VALID_PHONE,
        shape=_VALID_PHONE,
        context=_PHONE_CUES,
    ),
    EntityType(
        "local_phone",
        trigger="[0-9]",
        pattern=r"(?=[(0-9])(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])"
        r"\d{2,8}(?:[ .-]\d{2,4}){0,3}(?![\w-]|\.\d)",
        shape=_vote_sql(
            _rlike_sql(
                r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$"
            ),
            f"NOT length({_DIGITS}) BETWEEN 7 AND 12 OR "
            + _rlike_sql(r"^(?:19|20)\d\d[./-]|^\d\d[./-]\d\d[./-]\d{4}$"),
        ),
        context=_PHONE_CUES,
    ),
    EntityType(
        "spelled_email",
        trigger=r"[\[(]at[\])]",
        pattern=rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        shape=_rlike_sql(r"[^A-Za-z0-9-][A-Za-z]{2,24}$"),
        gazetteer=_vote_sql(
            _rlike_sql(f"(?i){_AT}{_regex_alternation(_MAIL_PROVIDERS)}")
        ),
        context=_MAIL_CUES,
    ),
    EntityType(
        "ssn",
        trigger="[0-9]",
        pattern=r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        shape=_rlike_sql(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        context=_context_vote_sql("security ssn taxpayer"),
    ),
    EntityType(
        "iban",
        trigger="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksum=_VALID_IBAN,
        gazetteer=_rlike_sql("^" + _regex_alternation(_IBAN_COUNTRIES)),
        context=_context_vote_sql("account bank compte cuenta iban konto"),
    ),
    EntityType(
        "secret",
        trigger="[0-9]|AKIA|ASIA|_",
        pattern=r"(?<![\w-])(?=[\w-]{20})"
        rf"(?={_regex_alternation(_KEY_PREFIXES)}|[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        shape=_vote_sql(
            "false",
            _rlike_sql(r"^(?:[A-Za-z]++|\d++)(?:[_-]++(?:[A-Za-z]++|\d++)){2,}+$"),
        ),
        gazetteer=_vote_sql(_rlike_sql("^" + _regex_alternation(_KEY_PREFIXES))),
        context=_context_vote_sql(
            "apikey bearer clave clé key passwd password passwort secret token"
        ),
    ),
    EntityType(
        "address",
        trigger="[0-9]",
        pattern=rf"\d(?<!\w\d)\d{{0,4}} (?:{_CAPITALISED} ){{1,3}}{_regex_alternation(_STREET_TYPES)}\b",
        gazetteer=_vote_sql(
            _rlike_sql(r"(?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St)$")
        ),
        context=_context_vote_sql("address adresse at dirección lives living ship"),
    ),
    EntityType(
        "name",
        trigger="",
        pattern=rf"(?=[A-Z])(?<![\p{{L}}\d])(?:{_TITLES}(?:{_CAPITALISED} (?=\p{{Lu}}\p{{Ll}}))?"
        rf"|{_regex_alternation(_FIRST_NAMES)} (?:\p{{Lu}}\. )?){_CAPITALISED}(?:-{_CAPITALISED})?(?!\p{{L}})",
        shape=_vote_sql(
            _rlike_sql("^" + _TITLES),
            _rlike_sql(rf" {_regex_alternation(_STREET_TYPES)}$"),
        ),
        gazetteer=_vote_sql(_rlike_sql(f"(?:^| ){_regex_alternation(_FIRST_NAMES)} ")),
        context=_context_vote_sql(
            "by contact dear name nom nombre regards signed", "fort hotel saint san st"
        ),
    ),
)
