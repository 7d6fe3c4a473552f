"""Made-up credentials and ordinary tokens, labelled, to learn formats from.

The prefixes and lengths are those that the services publish for their keys. What
follows a prefix is random, so no sample is a real credential.
"""

from __future__ import annotations

import random
import string

DIGITS = string.digits
HEX = "0123456789abcdef"
LETTERS = string.ascii_letters
ALNUM = LETTERS + DIGITS
URL_SAFE = ALNUM + "_-"

#: By service, the forms of its keys: fixed text, and (alphabet, length) for what is random.
FORMATS: dict[str, list[list[str | tuple[str, int]]]] = {
    "digitalocean": [["dop_v1_", (HEX, 64)]],
    "github": [["ghp_", (ALNUM, 36)], ["gho_", (ALNUM, 36)], ["ghs_", (ALNUM, 36)]],
    "gitlab": [["glpat-", (URL_SAFE, 20)]],
    "google": [["AIza", (URL_SAFE, 35)]],
    "huggingface": [["hf_", (LETTERS, 34)]],
    "jwt": [["eyJhbGciOiJ", (URL_SAFE, 25), ".eyJ", (URL_SAFE, 60), ".", (URL_SAFE, 43)]],
    "mailgun": [["key-", (HEX, 32)]],
    "npm": [["npm_", (ALNUM, 36)]],
    "sendgrid": [["SG.", (URL_SAFE, 22), ".", (URL_SAFE, 43)]],
    "shopify": [["shpat_", (HEX, 32)], ["shpss_", (HEX, 32)]],
    "slack": [["xoxb-", (DIGITS, 12), "-", (DIGITS, 12), "-", (ALNUM, 24)], ["xoxp-", (DIGITS, 12), "-", (DIGITS, 12), "-", (ALNUM, 24)]],
    "stripe": [["sk_live_", (ALNUM, 24)], ["rk_live_", (ALNUM, 24)]],
}

SYLLABLES = "an ar be ca co de di en er ex for ge in is ket la le li ma men na no on or pa per pro ra re ser si sta ter tion to un ver".split()


def credentials(service: str, count: int, seed: int = 1) -> list[str]:
    """``count`` made-up keys in the forms of a service."""
    rng = random.Random(f"{service} {seed}")
    forms = FORMATS[service]
    return ["".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=p[1])) for p in forms[i % len(forms)]) for i in range(count)]


def ordinary_tokens(count: int, seed: int = 1) -> list[str]:
    """``count`` made-up host names, paths, identifiers, versions, dates and long numbers."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    shape = lambda w: rng.choice([w, w, w.capitalize(), w.upper(), w + str(rng.randint(0, 999))])
    out = []
    for _ in range(count):
        number = str(rng.randint(10**9, 10**18))
        words = [shape(word()) for _ in range(rng.randint(2, 7))]
        out.append(rng.choices([rng.choice("._-/").join(words), "".join(words), number], [6, 3, 1])[0])
    return out
