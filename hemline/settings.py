"""Load rules and database connection settings from TOML files.

Each file mirrors the structure of its target dataclasses and only needs to specify overrides.
TOML tables are merged with the defaults; lists replace them.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import is_dataclass, replace
from enum import Enum
from pathlib import Path
from string import Template
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.database import Database


class SettingsError(ValueError):
    """Raised when a setting is unknown, incomplete or of the wrong type."""


def load_rules(path: str | Path) -> Rules:
    """Return the default rules with overrides from a TOML file applied."""
    return apply_settings(DEFAULT_RULES, _read_toml(path))


def apply_settings(rules: Rules, overrides: Mapping[str, Any]) -> Rules:
    """Return a copy of ``rules`` with the nested ``overrides`` applied."""
    return _build_value(Rules, overrides, rules, "rules")


def load_database(path: str | Path) -> Database:
    """Load connection settings from TOML, expanding ``${NAME}`` env variables in properties."""
    database = _build_value(Database, _read_toml(path), None, "database")
    templates = {key: Template(text) for key, text in database.properties.items()}
    try:
        resolved = {
            key: template.substitute(os.environ) for key, template in templates.items()
        }
    except KeyError as missing_var:
        raise SettingsError(
            f"database.properties: variable {missing_var} is not set"
        ) from None
    return replace(database, properties=resolved)


def parse_settings(lines: Iterable[str], origin: object = "setting") -> dict[str, Any]:
    """Parse lines of TOML into a dictionary."""
    try:
        return tomllib.loads("\n".join(lines))
    except tomllib.TOMLDecodeError as error:
        raise SettingsError(f"{origin}: {error}") from None


def _read_toml(path: str | Path) -> dict[str, Any]:
    return parse_settings([Path(path).read_text(encoding="utf-8")], origin=path)


def _build_value(kind: Any, raw: Any, default: Any, name: str) -> Any:
    """Convert ``raw`` to type ``kind``, filling in omitted values from ``default``."""
    if get_origin(kind) is UnionType:
        member_types = [member for member in get_args(kind) if member is not NoneType]
        kind = type(raw) if type(raw) in member_types else member_types[-1]
    if is_dataclass(kind):
        return _build_dataclass(kind, _require_type(dict, raw, name), default, name)
    if get_origin(kind) is tuple:
        items = enumerate(_require_type(list, raw, name))
        return tuple(
            _build_value(get_args(kind)[0], item, None, f"{name}[{i}]")
            for i, item in items
        )
    if get_origin(kind) is Mapping:
        key_type, value_type = get_args(kind)
        merged = dict(default or {})
        for raw_key, value in _require_type(dict, raw, name).items():
            key = _construct(name, key_type, raw_key)
            merged[key] = _build_value(
                value_type, value, merged.get(key), f"{name}.{raw_key}"
            )
        return merged
    if issubclass(kind, Enum) or (kind is float and type(raw) is int):
        return _construct(name, kind, raw)
    return _require_type(kind, raw, name)


def _build_dataclass(
    kind: type, overrides: dict[str, Any], default: Any, name: str
) -> Any:
    hints = get_type_hints(kind)
    if unknown := overrides.keys() - hints.keys():
        raise SettingsError(
            f"{name} has no {', '.join(sorted(unknown))}, only {', '.join(hints)}"
        )
    values = {
        key: _build_value(
            hints[key], value, getattr(default, key, None), f"{name}.{key}"
        )
        for key, value in overrides.items()
    }
    return _construct(name, kind, **(vars(default) if default else {}) | values)


def _construct(name: str, kind: type, /, *args: Any, **kwargs: Any) -> Any:
    try:
        return kind(*args, **kwargs)
    except (TypeError, ValueError) as error:
        raise SettingsError(f"{name}: {error}") from None


def _require_type(kind: type, value: Any, name: str) -> Any:
    if type(value) is not kind:
        raise SettingsError(
            f"{name} must be of type {kind.__name__}, not {type(value).__name__}"
        )
    return value
