"""Decoding of backslash escape sequences. Runs in Python because Spark has no Unicode name lookup."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, when

# Maps the character after a backslash to its decoded value. Backslash-newline is a line continuation.
SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
}
ESCAPE_PATTERN = re.compile(
    r"""\\(?:
        (?:u|U0000)(?P<high>[dD][89abAB][0-9a-fA-F]{2}) \\(?:u|U0000)(?P<low>[dD][c-fC-F][0-9a-fA-F]{2})
      | (?P<octal>[0-7]{1,3})
      | (?P<hex>x[0-9a-fA-F]{2} | u[0-9a-fA-F]{4} | U[0-9a-fA-F]{8})
      | N\{(?P<name>[^}]+)\}
      | (?P<incomplete>[xuUN] | \Z)
      | (?P<simple>.)
    )""",
    re.VERBOSE | re.DOTALL,
)


def _decode_escape(escape: re.Match) -> str:
    """Decode one escape sequence. Raises ValueError or KeyError if it is malformed."""
    match escape.lastgroup:
        case "simple":
            return SIMPLE_ESCAPES.get(escape["simple"], escape[0])
        case "octal":
            return chr(int(escape["octal"], 8))
        case "hex":
            return bytes.fromhex(escape["hex"][1:].zfill(8)).decode("utf-32-be")
        case "low":
            return bytes.fromhex(escape["high"] + escape["low"]).decode("utf-16-be")
        case "name" if len(char := unicodedata.lookup(escape["name"])) == 1:
            return char
    raise ValueError(f"broken escape {escape[0]}")


def unescape(text: str) -> str | None:
    """Decode the escape sequences in ``text`` in a single pass, returning None if any is malformed."""
    try:
        return ESCAPE_PATTERN.sub(_decode_escape, text)
    except (ValueError, KeyError):
        return None


def unescape_or_keep(texts: pa.Array, as_latin_1: bool = False) -> pa.Array:
    """Decode escape sequences in a batch of texts, leaving any text with a malformed sequence unchanged.

    If ``as_latin_1`` is set, literal non-ASCII characters are also encoded as UTF-8 and decoded as Latin-1.
    """

    def decode(text: str) -> str:
        decoded = unescape(text.encode().decode("latin-1") if as_latin_1 else text)
        return text if decoded is None else decoded

    mask = pc.match_substring(texts, "\\")
    if as_latin_1:
        mask = pc.or_(mask, pc.invert(pc.string_is_ascii(texts)))
    return pc.replace_with_mask(
        texts, mask, pa.array(map(decode, texts.filter(mask).to_pylist()), texts.type)
    )


def try_unescape(text: Column) -> Column:
    """Apply :func:`unescape` to a column. Only values containing a backslash are sent to the Python worker."""

    @arrow_udf("string")
    def unescape_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and unescape(value) for value in texts.to_pylist()], pa.string()
        )

    has_backslash = text.contains("\\")
    return when(
        has_backslash, unescape_batch(when(has_backslash, make_valid_utf8(text)))
    ).otherwise(text)
