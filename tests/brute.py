"""Plain-Python reference computations for the tests."""

from __future__ import annotations

import csv
import math


def levenshtein(a: str, b: str) -> int:
    """Edit distance over code points."""
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def nearest(value: str, catalog: list[tuple[int, str]]):
    """Catalog entry ``(rank, name)`` at least distance; the smallest rank wins ties."""
    if not catalog:
        return None, None
    d, _, name = min((levenshtein(value, n), r, n) for r, n in catalog)
    return name, d


def haversine_km(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def parse_csv_line(text: str):
    """Fields of one CSV line, or None when a quote is left open."""
    if text.count('"') % 2:
        return None
    return next(csv.reader([text]))
