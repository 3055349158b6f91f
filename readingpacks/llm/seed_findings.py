"""Labelled findings to bootstrap the secret detection model before real findings have been reviewed.

All generated values are random: credentials in the formats and contexts in which they typically leak, and harmless
strings that resemble them. They are embedded in corpus passages so that the model adapts to the corpus text.
Additional negative examples come from the source code of this project's public dependencies.
"""

import re
from base64 import b64encode, urlsafe_b64encode
from collections.abc import Iterator, Sequence
from importlib.resources import files
from random import Random
from string import ascii_letters, ascii_uppercase, digits
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from readingpacks.llm.secrets import (
    PART_KINDS,
    Candidate,
    candidates,
    drop_overlapping_candidates,
)

N_SEED_FINDINGS = 12_000
N_CODE_FINDINGS = 5_000
N_PASSAGES, CHARS_PER_PASSAGE = 500, 200

# Directories of installed packages whose source contains no credentials.
CODE_FOLDERS = (
    "pyspark",
    "pyspark/core",
    "pyspark/sql",
    "pyarrow",
    "numpy/lib",
    "numpy/f2py",
    "pandas/io",
)

# Config keys that typically hold credentials, and keys that hold non-secret values.
SECRET_NAMES = (
    "password passwd pwd pass passphrase secret secret_key client_secret token auth auth_key access_key access_token "
    "api_key apikey private_key signing_key encryption_key master_key credential credentials session_key bearer"
).split()
NON_SECRET_NAMES = (
    "id uuid request_id trace_id commit revision checksum sha256 md5 etag digest integrity version name title author "
    "path file url host class type date created description color format language note source status message example"
).split()
NAME_PREFIXES = (
    "",
    "",
    "",
    "db_",
    "app_",
    "my_",
    "user_",
    "service_",
    "prod_",
    "admin_",
    "x_",
)

# Documented access token prefixes of widely used services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)

ASSIGNMENT_TEMPLATES = (
    "NAME={}",
    "NAME = {}",
    'NAME = "{}"',
    "NAME='{}'",
    "NAME: {}",
    '"NAME": "{}",',
    "--NAME={}",
)
PLACEHOLDERS = (
    "${{{}}}",
    "YOUR_{}_HERE",
    "os.environ.get({})",
    "process.env.{}",
    "settings.{}",
    "{{{{{}}}}}",
)

_WORDS = "summer river window garden little report change number people system market letter simple travel".split()


class _SyntheticValueGenerator:
    """Generates random values and context templates. A template is a string with ``{}`` in place of the value."""

    def __init__(self, rng: Random, words: Sequence[str]) -> None:
        self._random, self._words = rng, words

    def _pick(self, *options: str) -> str:
        return self._random.choice(options)

    def _signs(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _some_words(self, min_words: int, max_words: int) -> list[str]:
        words = self._random.choice((self._words, _WORDS, NON_SECRET_NAMES))
        return self._random.choices(words, k=self._random.randint(min_words, max_words))

    def _name(self, names: Sequence[str]) -> str:
        name = self._pick(*NAME_PREFIXES) + self._pick(*names)
        return self._pick(
            name,
            name,
            name.upper(),
            name.title().replace("_", ""),
            name.replace("_", "-"),
        )

    def _assigned(self, names: Sequence[str]) -> str:
        return self._pick(*ASSIGNMENT_TEMPLATES).replace("NAME", self._name(names))

    def _digest(self) -> str:
        return self._random.randbytes(self._random.choice((16, 20, 32))).hex()

    def _base64(self, min_bytes: int, max_bytes: int) -> str:
        return b64encode(
            self._random.randbytes(self._random.randint(min_bytes, max_bytes))
        ).decode()

    def _key(self) -> str:
        return self._pick(
            self._signs(ascii_letters + digits, 20, 48), self._base64(18, 48)
        )

    def _issued_token(self) -> str:
        claims = (
            f'{{"{word}":"{self._digest()[:12]}"}}'
            for word in ("alg", *self._some_words(1, 1))
        )
        jwt = ".".join(
            [
                *(
                    urlsafe_b64encode(part.encode()).decode().rstrip("=")
                    for part in claims
                ),
                self._digest(),
            ]
        )
        prefixed = self._pick(*TOKEN_PREFIXES) + self._signs(
            ascii_letters + digits, 24, 40
        )
        return self._pick(
            prefixed,
            prefixed,
            prefixed,
            jwt,
            "AKIA" + self._signs(ascii_uppercase + digits, 16, 16),
        )

    def _password(self) -> str:
        phrase = (
            "".join(self._some_words(1, 2)).title()
            + self._signs(digits, 1, 4)
            + self._signs("!#$%*", 0, 1)
        )
        return self._pick(phrase, self._signs(ascii_letters + digits + "!#$%*", 8, 20))

    def _placeholder(self) -> str:
        variable = self._pick(*PLACEHOLDERS).format(self._name(SECRET_NAMES).upper())
        return self._pick(
            variable, variable, self._signs(self._pick("x", "X", "*", "0"), 8, 36)
        )

    def _identifier(self) -> str:
        words = self._some_words(3, 6)
        joined = self._pick("-", "_", "/", "").join(words) + self._signs(digits, 0, 4)
        return self._pick(
            joined, joined, joined.upper(), "".join(map(str.title, words))
        )

    def _plain_value(self) -> str:
        word = "".join(self._some_words(1, 3))
        number = self._pick(".", "-", ":", "").join(
            self._signs(digits, 2, 6) for _ in range(4)
        )
        variants = (
            word,
            word.title(),
            word.upper(),
            word + self._signs(".!?#$%&*", 1, 3),
            f"{word}@example.org",
        )
        return self._pick(*variants, number, self._identifier())

    def _path(self) -> str:
        separator = self._pick("/", "/", "/", "-", "_")
        return separator.join([*self._some_words(2, 8), "{}", *self._some_words(0, 1)])

    def _uuid(self) -> str:
        return str(UUID(int=self._random.getrandbits(128), version=4))

    def _address(self) -> str:
        user, host = self._some_words(2, 2)
        return f"{self._pick('postgres', 'mysql', 'https', 'redis', 'ftp')}://{user}:{{}}@{host}.example"

    def _block(self, *labels: str) -> tuple[str, str]:
        label = self._pick(*labels)
        return (
            f"-----BEGIN {label}-----\n{{}}\n-----END {label}-----",
            f"{self._base64(48, 48)}\n{self._base64(9, 48)}",
        )

    def secret(self) -> tuple[str, str]:
        """Return a context template and a synthetic credential."""
        match self._random.randrange(10):
            case 0 | 1:
                return self._assigned(SECRET_NAMES), self._password()
            case 2 | 3:
                return self._assigned(SECRET_NAMES), self._pick(
                    self._key(), self._key(), self._digest()
                )
            case 4 | 5 | 6:
                templates = (
                    "{}",
                    "{}",
                    '"{}"',
                    self._assigned(SECRET_NAMES + NON_SECRET_NAMES),
                    self._path(),
                    self._path(),
                )
                return self._pick(*templates), self._issued_token()
            case 7:
                return (
                    self._pick(
                        "Bearer {}",
                        "Basic {}",
                        "the key is {}",
                        "secret {}",
                        "token {}",
                    ),
                    self._key(),
                )
            case 8:
                return self._address(), self._password()
            case _:
                return self._block(
                    "PRIVATE KEY",
                    "RSA PRIVATE KEY",
                    "EC PRIVATE KEY",
                    "OPENSSH PRIVATE KEY",
                )

    def look_alike(self) -> tuple[str, str]:
        """Return a context template and a harmless value that resembles a credential."""
        match self._random.randrange(10):
            case 0:
                return (
                    self._pick(self._assigned(SECRET_NAMES), self._address()),
                    self._placeholder(),
                )
            case 1 | 2 | 3:
                return (
                    self._assigned(
                        self._random.choice((NON_SECRET_NAMES, self._words))
                    ),
                    self._plain_value(),
                )
            case 4:
                return self._pick(
                    self._assigned(NON_SECRET_NAMES), "commit {}"
                ), self._pick(self._digest(), self._uuid())
            case 5 | 6 | 7:
                template = self._pick(
                    "{}", "{}", "{}", "https://example.org/{}", self._path()
                )
                return template, self._pick(self._identifier(), self._uuid())
            case 8:
                return self._pick(
                    "data:image/png;base64,{}", 'integrity="sha384-{}"'
                ), self._base64(24, 72)
            case _:
                return self._block(
                    "CERTIFICATE", "PUBLIC KEY", "RSA PUBLIC KEY", "PGP SIGNATURE"
                )


def _to_labelled_finding(match: Candidate, is_secret: bool) -> dict:
    return {
        "kind": match.kind,
        **dict(zip(("before", "value", "after"), match.in_context)),
        "is_secret": is_secret,
    }


def sample_code_findings(n_findings: int, seed: int) -> list[dict]:
    """Sample up to ``n_findings`` candidates from ``CODE_FOLDERS`` as negative examples, deduplicated by value."""
    folders = (
        files(package) / folder
        for package, _, folder in (name.partition("/") for name in CODE_FOLDERS)
    )
    modules = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".py")
    )
    sources = sorted(module.read_text(encoding="utf-8") for module in modules)
    matches = list(
        {m.in_context[1]: m for source in sources for m in candidates(source)}.values()
    )
    return [
        _to_labelled_finding(m, False)
        for m in Random(seed).sample(matches, min(n_findings, len(matches)))
    ]


def generate_synthetic_findings(
    passages: Sequence[str], n_values: int, seed: int
) -> Iterator[dict]:
    """Yield labelled candidates in and around ``n_values`` synthetic values, alternating secrets and non-secrets."""
    rng, passages = Random(seed), [*passages, " ".join(_WORDS)]
    generator = _SyntheticValueGenerator(
        rng, sorted(set(re.findall(r"[a-z]{3,12}", " ".join(passages).lower())))
    )
    for i in range(n_values):
        is_secret = i % 2 == 0
        template, value = generator.secret() if is_secret else generator.look_alike()
        prefix, suffix = template.split("{}")
        head, tail = (rng.choice(passages)[: rng.randrange(60)] for _ in range(2))
        before = head + rng.choice(" \n") * bool(head) + prefix
        after = suffix + rng.choice(" \n") + tail
        start, end = len(before), len(before) + len(value)
        matches = candidates(before + value + after.rstrip())
        if is_secret and prefix.endswith(tuple("/-_")):
            # For a secret inside a path, keep only the tightest match. Longer matches have no clear label.
            covering = [
                m
                for m in matches
                if min(m.end, end) - max(m.start, start) > len(value) * 0.7
            ]
            matches = sorted(covering, key=lambda m: m.end - m.start)[:1]
        # Deduplicate so that a value matched by several rules is not overweighted in training and calibration.
        part_matches = [] if is_secret else [m for m in matches if m.kind in PART_KINDS]
        for match in dict.fromkeys(
            [*drop_overlapping_candidates(matches), *part_matches]
        ):
            yield _to_labelled_finding(
                match, is_secret and match.start < end and match.end > start
            )


def build_seed_findings(
    docs: DataFrame, n_values: int = N_SEED_FINDINGS, seed: int = 0
) -> DataFrame:
    """Build training data for :func:`readingpacks.llm.secrets.fit_secret_model`.

    At most ``N_PASSAGES`` short passages are sampled from ``docs`` as context for the synthetic values.
    """
    text_hash = xxhash64("text", lit(seed))
    start = 1 + pmod(text_hash, greatest(length("text") - CHARS_PER_PASSAGE, lit(1)))
    passage = make_valid_utf8(substring("text", start.cast("int"), CHARS_PER_PASSAGE))
    sample = (
        docs.where(col("text") != "")
        .select(text_hash.alias("lot"), passage.alias("passage"))
        .orderBy("lot")
    )
    passages = sample.limit(N_PASSAGES).toArrow()["passage"].to_pylist()
    findings = [
        *generate_synthetic_findings(passages, n_values, seed),
        *sample_code_findings(N_CODE_FINDINGS, seed),
    ]
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(findings))
