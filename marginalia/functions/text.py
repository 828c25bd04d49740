"""Title word extraction.

Inline tags (``<i>``, ``</sub>``) are removed, then every ASCII punctuation
character is deleted (so ``Cost-Based`` becomes ``costbased``), the text is
lower-cased and split on single spaces, and empty tokens are dropped.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An inline tag: '<', an optional '/', letters or digits, '>'.
INLINE_TAG_PATTERN = r"</?[A-Za-z0-9]+>"
# The 32 ASCII punctuation characters: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCT_PATTERN = r"[!-/:-@\[-`{-~]"


def strip_inline_tags(text) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, INLINE_TAG_PATTERN, "")


def title_words(title) -> Column:
    """array<string> of normalised words of ``title``; null title gives an empty array."""
    title = F.col(title) if isinstance(title, str) else title
    cleaned = F.lower(F.regexp_replace(strip_inline_tags(title), ASCII_PUNCT_PATTERN, ""))
    words = F.split(cleaned, " ", -1)
    return F.coalesce(F.filter(words, lambda w: w != ""), F.array().cast("array<string>"))


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without case, accents and extra spaces.  Spark has no Unicode decomposition."""
    def fold(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
        return re.sub(" +", " ", "".join(letters)).strip(" ")
    return names.map(fold, na_action="ignore")
