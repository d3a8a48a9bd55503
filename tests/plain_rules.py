"""Reference rule-file parser built on Python's json module, used to verify the Spark implementation."""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal


def validate_rule_file(body: str | None) -> tuple:
    """Return the file's error code, rule count and the indices of its invalid rules."""
    try:
        rules = _parse_json(body)
    except (TypeError, ValueError):
        return "not_json", None, None
    if not isinstance(rules, list):
        return "not_array", None, None
    invalid_indices = [
        index for index, rule in enumerate(rules) if not _is_valid_rule(rule)
    ]
    return "bad_rule" if invalid_indices else None, len(rules), invalid_indices


def parse_valid_rules(files: list[dict]) -> list[tuple]:
    """Return one row per rule from the files that pass validation."""
    return [
        (
            *(file["rule_file_id"], index, file["book_id"], _as_list(rule["payee"])),
            *(
                _parse_date(rule.get("start")),
                _parse_date(rule.get("end")),
                "once" in rule,
            ),
            *(
                _as_list(rule.get("day")),
                isinstance(rule["day"], list) if "day" in rule else None,
            ),
            *(
                _as_list(rule.get("dow")),
                float(rule["probability"]) if "probability" in rule else None,
            ),
            [_parse_leg(*leg) for leg in rule["postings"]],
        )
        for file in files
        if validate_rule_file(file["body"])[0] is None
        for index, rule in enumerate(_parse_json(file["body"]))
    ]


def _parse_json(body):
    return json.loads(body, parse_float=Decimal, parse_constant=int)


def _as_list(value):
    return value if value is None or isinstance(value, list) else [value]


def _parse_date(text):
    try:
        return date(
            *map(int, re.fullmatch(r"(\d{4})/(\d\d)/(\d\d)", text, re.ASCII).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def _parse_leg(account, value=None):
    bounds = [float(bound) for bound in value] if isinstance(value, list) else []
    amount = (
        Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if _is_amount(value)
        else None
    )
    return {
        "account": account,
        "amount": amount,
        **dict(zip(("low", "high", "peak"), [*bounds, None, None, None])),
    }


def _is_amount(value):
    return type(value) in (int, Decimal) and abs(value) < 10**12


def _is_valid_leg(leg):
    match leg:
        case [str()] | [str(), None]:
            return True
        case [str(), [*bounds]]:
            return len(bounds) in (2, 3) and all(map(_is_amount, bounds))
        case [str(), amount]:
            return _is_amount(amount)
    return False


def _is_valid_rule(rule):
    match rule:
        case {"payee": str() | [_, *_] as payee, "postings": [*legs]}:
            days = [
                day
                for key in ("day", "dow")
                for day in _as_list(rule.get(key, [])) or ()
            ]
            return (
                all(isinstance(name, str) for name in _as_list(payee))
                and all(map(_is_valid_leg, legs))
                and all(
                    _parse_date(rule[key]) for key in ("start", "end") if key in rule
                )
                and None not in (rule.get("day", 0), rule.get("dow", 0))
                and all(type(day) is int and -(2**31) <= day < 2**31 for day in days)
                and type(rule.get("probability", 1)) in (int, Decimal)
            )
    return False
