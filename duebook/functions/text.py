"""Unicode-aware trimming and title-casing, using native Spark expressions that support codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))
_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_CAPITALISED_WORDS = r"\A[A-Z]\p{Ll}*+(?:[ '-][A-Z]\p{Ll}*+)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so ``semi-annual`` becomes ``Semi-Annual``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each
    run. Existing spaces are escaped first so that only the temporary ones are removed afterwards.
    """
    escaped = _replace_all(text, ("~", "~1"), (" ", "~0"))
    capitalised = F.initcap(F.regexp_replace(escaped, f"{_CASED_LETTER}++", " $0"))
    return _replace_all(capitalised, (" ", ""), ("~0", " "), ("~1", "~"))


def standardize(text: Column) -> Column:
    """Strip and title-case text. Most values are already clean and need only one regex match."""
    return F.when(text.rlike(_CAPITALISED_WORDS), text).otherwise(
        title_case(strip(text))
    )


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
