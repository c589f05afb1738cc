"""Text normal forms of free-typed Spanish values.

* ``normalize_text``       -- plain form: upper case, light punctuation deleted,
                              acute vowels unaccented; Ñ, Ü and spaces kept.
* ``normalize_noisy_text`` -- plain form that also deletes symbols and maps Ã to A,
                              which blunts UTF-8 text mis-read as Latin-1.
* ``ascii_fold``           -- upper case with Latin letters stripped of their marks.
* ``fold_name``            -- ``ascii_fold`` plus the plain form's punctuation deletion;
                              the common key of place names across sources.
* ``fold_phrase``          -- ``fold_name`` trimmed, with runs of spaces collapsed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the plain form deletes: . , ! ¡ ? ¿
PLAIN_DELETE = ".,!¡?¿"
# Characters the noisy-text form deletes on top of those: © @ # ³ $ % & / ( ) =
NOISY_DELETE = PLAIN_DELETE + "©@#³$%&/()="
# Acute vowels and their plain letters.
ACUTE_VOWELS, PLAIN_VOWELS = "ÁÉÍÓÚ", "AEIOU"


def _latin_marks_table() -> tuple[str, str]:
    """Latin letters that decompose to an ASCII letter plus marks, with that letter; then the
    combining marks themselves, which have no counterpart and so are deleted."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if (len(parts) > 1 and base.isascii() and base.isalpha()
                and all(unicodedata.category(m) == "Mn" for m in marks)):
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(map(chr, range(0x0300, 0x0370))), "".join(dst)


LATIN_MARKED, LATIN_BASE = _latin_marks_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    # Characters without a counterpart are deleted.
    return F.translate(F.upper(_col(c)), ACUTE_VOWELS + PLAIN_DELETE, PLAIN_VOWELS)


def normalize_noisy_text(c) -> Column:
    return F.translate(F.upper(_col(c)), ACUTE_VOWELS + "Ã" + NOISY_DELETE, PLAIN_VOWELS + "A")


def ascii_fold(c) -> Column:
    return F.translate(F.upper(_col(c)), LATIN_MARKED, LATIN_BASE)


def fold_name(c) -> Column:
    return F.translate(F.upper(_col(c)), LATIN_MARKED + PLAIN_DELETE, LATIN_BASE)


def fold_phrase(c) -> Column:
    return F.trim(F.regexp_replace(fold_name(c), r"(?U)\s+", " "))
