"""Findings with a reviewer's verdict, made up by rule.

Real reviewed credentials can't be shipped. So each line below is a way in which
credentials, or strings that only look like them, stand in text, and is filled
with random values of the right shape. Teams add the findings that they have
reviewed themselves.
"""

from __future__ import annotations

import random
import string

# Words for file names and prose; also part of every dictionary.
COMMON_WORDS = (
    "about after again article before between change city company country early family garden garage history house image large letter"
    " light market member minute morning nature number office people picture place point public report river school story street"
    " summer system today travel update water weather winter world write"
).split()

CREDENTIALS = (
    'token = "{hex40}"', "api_key: {mixed32}", "API_KEY={upper20}", 'secret = "{mixed40}"', 'password = "{password}"', "passwd={password}",
    "password: '{password}'", 'the token: "{short}"', "access_key = {aws}", "AWS_SECRET_ACCESS_KEY={mixed40}", "use {aws} for this",
    "{word} {aws} {word}", "key {aws}", "{word} ghp_{mixed36} {word}", "with sk_live_{mixed24}", "xoxb-{digits12}-{mixed24}", "token ghp_{mixed36}",
    "Authorization: Bearer {mixed40}", "api_key: '{letters}'", "secret: {hex64}", "private_key = {mixed64}", '"auth": "{hex32}"',
)
HARMLESS = (
    "fixed in commit {hex40}", "commit {hex40}", "revision {hex40} {word}", "{word} at {hex40}", "sha256:{hex64}", "image@sha256:{hex64}",
    "sha1 {hex40}", "SHA-256 checksum {hex64}", "md5: {hex32}", "checksum = {hex64}", 'etag: "{hex32}"', "hash {hex40}", "digest = {hex64}",
    "{word} {hex40} {word}", "{uuid}", "id = {uuid}", "request {uuid} {word}", "{digits16}", "order {digits16} {word}", "call {digits18}",
    "{word}{word}{word}{digits2}.html", "/{word}/{word}-{word}-{digits2}", "https://{word}.example/{word}/{digits4}/{word}-{word}",
    "{word}_{word}_{word}_{digits4}.jpg", "the secret: {word}, {word}", "password: {word} {word}", "the token: {word}.", "auth: {digits4}",
    "token = {uuid}", "secret: {word}", "password = {digits2}",
)


def _values(rng: random.Random) -> dict[str, str]:
    of = lambda letters, n: "".join(rng.choices(letters, k=n))
    small, mixed, upper = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    found = {f"hex{n}": of(small, n) for n in (32, 40, 64)}
    found |= {f"mixed{n}": of(mixed, n) for n in (24, 32, 36, 40, 64)}
    found |= {f"digits{n}": of(string.digits, n) for n in (2, 4, 12, 16, 18)}
    digits, alphabet = of(small, 32), rng.choice((small, mixed, string.ascii_lowercase))
    return found | {
        "upper20": of(upper, 20),
        "aws": "AKIA" + of(upper, 16),
        "short": of(string.ascii_lowercase, 1) + of(string.digits, rng.randint(1, 3)),
        "letters": of(string.ascii_lowercase, rng.randint(8, 20)),
        "password": rng.choice("!$%&*#").join(of(alphabet, rng.randint(1, 6)) + rng.choice(string.digits) for _ in range(rng.randint(1, 4))),
        "uuid": "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:])),
    }


def reviewed_texts(each: int = 40, seed: int = 11) -> list[tuple[str, float]]:
    """``each`` texts for every line above, with 1 for a credential and 0 for none."""
    rng, found = random.Random(seed), []
    for label, lines in ((1.0, CREDENTIALS), (0.0, HARMLESS)):
        for line in lines * each:
            prose = lambda: " ".join(rng.choices(COMMON_WORDS, k=3))
            while "{word}" in line:
                line = line.replace("{word}", rng.choice(COMMON_WORDS), 1)
            found.append((f"{prose()} {line.format(**_values(rng))} {prose()}", label))
    return found
