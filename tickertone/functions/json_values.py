"""Typed access to the members of a JSON object parsed by `operators.parsing`."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Suffix for the helper keys that the parser injects. It is random so input data cannot spoof it.
SENTINEL = f"_{secrets.token_hex(6)}"


class JsonMember:
    """Typed accessor for one JSON object member. For duplicate keys, the last value is used.

    The parser stores the value as text alongside a type hint: an empty string for a string, the
    full literal for a number, and the first character for any other value.
    """

    def __init__(self, parsed: Column | str, name: str):
        parsed = F.col(parsed) if isinstance(parsed, str) else parsed
        self._value = parsed[name]
        self._start = parsed[name + SENTINEL]

    def is_present(self) -> Column:
        """Check whether the key exists, even if its value is JSON null."""
        return self._start.isNotNull()

    def is_string(self) -> Column:
        return self._start == ""

    def as_text(self) -> Column:
        """Return a string's content, null for JSON null, or the JSON text of any other value."""
        cleaned_json = F.regexp_replace(
            self._value, f'"[a-z_]+{SENTINEL}":"[^"]*",', ""
        )
        return (
            F.when(self._start.isin("{", "["), cleaned_json)
            .when(self._start.isin("", "n", "t", "f"), self._value)
            .otherwise(self._start)
        )

    def as_string(self) -> Column:
        """Return a JSON string's content, or null for any other type."""
        return F.when(self.is_string(), self._value)

    def as_integer(self) -> Column:
        """Cast a JSON integer to long; null otherwise, including quoted numbers and overflow."""
        return self._start.try_cast("long")

    def as_number(self) -> Column:
        """Cast a JSON number to double; null otherwise, including quoted numbers."""
        return self._start.try_cast("double")

    def as_lenient_number(self) -> Column:
        """Cast a JSON number or a quoted decimal number to double."""
        quoted = F.when(
            self.as_string().rlike(DECIMAL_NUMBER_PATTERN), self._value.cast("double")
        )
        return F.coalesce(self.as_number(), quoted)
