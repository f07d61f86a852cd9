"""JSON field types for journal messages, each defined once as Spark SQL.

A field type provides the ``from_json`` schema, a validation predicate and an expression for the
decoded value.

``from_json`` is strict about numbers, but coerces *any* JSON value to a string, so there are two
parsing modes. The fast mode uses strings and accepts only text that must have been a JSON string.
The ``exact`` mode uses variants, which preserve the JSON type but take three times as long; it is
the fallback for the few messages that the fast mode rejects.
"""

from dataclasses import dataclass, replace
from typing import Self

# Matches the prefix or full text of a non-string JSON value that was coerced to a string.
_NOT_A_STRING = r'[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z'


@dataclass(frozen=True, kw_only=True)
class JsonType:
    """Base class for JSON field types. A field is required unless it is marked optional."""

    is_optional: bool = False

    @property
    def optional(self) -> Self:
        """A copy of this type that allows the field to be null or absent."""
        return replace(self, is_optional=True)

    def json_type(self, exact: bool) -> str:
        """Return the Spark SQL type that ``from_json`` should parse the field as."""
        raise NotImplementedError

    def check(self, field: str, exact: bool) -> str:
        """Return a SQL predicate that validates the field and never evaluates to null."""
        return f"IF({self._absent(field, exact)}, {self.is_optional}, {self._holds(field, exact)})"

    def value(self, field: str) -> str:
        """Return a SQL expression that decodes a valid field parsed in fast mode."""
        return field

    def _absent(self, field: str, exact: bool) -> str:
        return f"{field} IS NULL"

    def _holds(self, field: str, exact: bool) -> str:
        raise NotImplementedError


@dataclass(frozen=True)
class ScalarType(JsonType):
    """A JSON number or boolean that fits a SQL type and meets a condition."""

    sql_type: str
    condition: str = "true"

    def json_type(self, exact: bool) -> str:
        return self.sql_type

    def _holds(self, field: str, exact: bool) -> str:
        return self.condition.replace("@", field)


@dataclass(frozen=True)
class Text(JsonType):
    """A JSON string that matches a pattern. In the SQL templates, ``@`` is the text placeholder."""

    pattern: str = "(?s:.*+)"
    condition: str = "true"
    decoded: str = "@"

    def json_type(self, exact: bool) -> str:
        return "variant" if exact else "string"

    def value(self, field: str) -> str:
        return self.decoded.replace("@", field)

    def _absent(self, field: str, exact: bool) -> str:
        return (
            f"{field} IS NULL OR is_variant_null({field})"
            if exact
            else f"{field} IS NULL"
        )

    def _holds(self, field: str, exact: bool) -> str:
        text = f"CAST({field} AS STRING)" if exact else field
        is_string = f"schema_of_variant({field}) = 'STRING' AND " if exact else ""
        coercion_guard = "" if exact else f"(?!{_NOT_A_STRING})"
        matches = rf"{text} RLIKE r'\A{coercion_guard}{self.pattern}\z'"
        return f"{is_string}{matches} AND {self.condition.replace('@', text)}"


@dataclass(frozen=True)
class ListType(JsonType):
    """A JSON array whose elements all have the same type."""

    element: JsonType

    def json_type(self, exact: bool) -> str:
        return f"array<{self.element.json_type(exact)}>"

    def value(self, field: str) -> str:
        return f"transform({field}, item -> {self.element.value('item')})"

    def _holds(self, field: str, exact: bool) -> str:
        return f"forall({field}, item -> {self.element.check('item', exact)})"


@dataclass(frozen=True)
class RecordType(JsonType):
    """A JSON object. Fields other than the listed ones are ignored."""

    fields: dict[str, JsonType]

    def json_type(self, exact: bool) -> str:
        members = (
            f"`{name}`: {field_type.json_type(exact)}"
            for name, field_type in self.fields.items()
        )
        return f"struct<{', '.join(members)}>"

    def value(self, field: str) -> str:
        members = (
            f"'{name}', {field_type.value(f'{field}.{name}')}"
            for name, field_type in self.fields.items()
        )
        return f"IF({field} IS NULL, NULL, named_struct({', '.join(members)}))"

    def checks(self, field: str, exact: bool) -> dict[str, str]:
        """Return the validation predicate for each nested field, keyed by name."""
        return {
            name: field_type.check(f"{field}.{name}", exact)
            for name, field_type in self.fields.items()
        }

    def _holds(self, field: str, exact: bool) -> str:
        return " AND ".join(self.checks(field, exact).values())
