"""Pseudowords for the starter training sets, which keep the trained models language-agnostic."""

from __future__ import annotations

import random

_ONSETS = ("", "", *"bcdfghjklmnprstvwz", "br", "ch", "pl", "sh", "st", "th", "tr")
_VOWELS = (*"aeiou", "e", "ea", "io", "ou")
_CODAS = ("", "", "", *"dlnrst", "nd", "ng")


def generate_pseudoword(rng: random.Random) -> str:
    """Generate a pronounceable pseudoword of one to three syllables."""
    syllables = range(rng.choice((1, 1, 2, 2, 3)))
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_VOWELS) + rng.choice(_CODAS)
        for _ in syllables
    )
