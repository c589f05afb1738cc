"""Ordered substring rules that map noisy spellings to canonical groups.

Both rule lists are applied to the noisy-text normal form; the first rule with a
pattern contained in the value wins.  Patterns pass through the same normal form,
so an accented pattern still matches its unaccented input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import normalize_noisy_text

# Borough rules: (rule number, substrings, canonical borough).
BOROUGH_RULES = [
    (1, ["XO"], "XOCHIMILCO"),
    (2, ["MAGDA"], "LA MAGDALENA CONTRERAS"),
    (3, ["COYO"], "COYOACAN"),
    (4, ["POTZA"], "AZCAPOTZALCO"),
    (5, ["TLAL"], "TLALPAN"),
    (6, ["TLAH"], "TLAHUAC"),
    (7, ["CUAJ"], "CUAJIMALPA DE MORELOS"),
    (8, ["BENITO", "JUAREZ"], "BENITO JUAREZ"),
    (9, ["MILPA"], "MILPA ALTA"),
    (10, ["TAPALA"], "IZTAPALAPA"),
    (11, ["CALCO"], "IZTACALCO"),
    (12, ["MOC", "CONDESA", "ROMA"], "CUAUHTEMOC"),
    (13, ["MADERO"], "GUSTAVO A MADERO"),
    (14, ["VENUSTIANO"], "VENUSTIANO CARRANZA"),
    (15, ["MIGUEL", "POLANCO"], "MIGUEL HIDALGO"),
    (16, ["ALVARO"], "ALVARO OBREGON"),
]

# Violation-category rules: (rule number, substrings, family).
CATEGORY_RULES = [
    (1, ["INCOMPLETA"], "DOCUMENTACION INCOMPLETA"),
    (2, ["NO TENER LICENCIA"], "DOCUMENTACION INCOMPLETA"),
    (3, ["MAL USO"], "USO INCORRECTO DE LA VIA PUBLICA"),
    (4, ["ABANDONO"], "USO INCORRECTO DE LA VIA PUBLICA"),
    (5, ["ESTACIONAR"], "USO INCORRECTO DE LA VIA PUBLICA"),
    (6, ["EXCEDER"], "EXCESO DE VELOCIDAD"),
    (7, ["EFECTOS"], "CONDUCIR BAJO INFLUENCIA"),
    (8, ["NO RESPETAR"], "INFRACCIONES DE TRANSITO"),
    (9, ["VIOLACIONES DE VEH"], "INFRACCIONES DE TRANSITO"),
    (10, ["INMOVILIZACIÓN"], "INFRACCIONES DE TRANSITO"),
    (11, ["INCUMPLIR"], "SEGURIDAD VIAL"),
    (12, ["VIOLAR NORMAS"], "SEGURIDAD VIAL"),
    (13, ["PONER EN RIESGO"], "SEGURIDAD VIAL"),
]

# Family of a category that no rule matches.
OTHER_GROUP = "OTROS"


def _first_match(normalised: Column, rules, pick) -> Column:
    out = None
    for rule in rules:
        hit = None
        for p in rule[1]:
            t = normalised.contains(normalize_noisy_text(F.lit(p)))
            hit = t if hit is None else (hit | t)
        out = F.when(hit, F.lit(pick(rule))) if out is None else out.when(hit, F.lit(pick(rule)))
    return out


def borough_rule_no(normalised: Column) -> Column:
    return _first_match(normalised, BOROUGH_RULES, lambda r: r[0])


def canonical_borough(normalised: Column) -> Column:
    """Canonical borough of a noisy-text normal form, NULL when no rule matches."""
    return _first_match(normalised, BOROUGH_RULES, lambda r: r[2])


def category_rule_no(normalised: Column) -> Column:
    return _first_match(normalised, CATEGORY_RULES, lambda r: r[0])


def category_group(normalised: Column) -> Column:
    """Family of a noisy-text normal form; OTROS when none matches or NULL."""
    return F.coalesce(_first_match(normalised, CATEGORY_RULES, lambda r: r[2]), F.lit(OTHER_GROUP))


def borough_of(raw) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return canonical_borough(normalize_noisy_text(raw))


def group_of(raw) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return category_group(normalize_noisy_text(raw))
