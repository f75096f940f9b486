"""Bootstrap training data for the secret detection model from an unlabeled corpus.

Rule matches in the corpus are labeled as secrets. In addition, synthetic credentials and harmless
look-alikes (hard negatives) are injected into corpus excerpts. Manually labeled findings can be
added to the result or used instead of it.
"""

import base64
import json
import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from marquee.llm.frames import store, to_valid_text
from marquee.llm.kernels.candidates import (
    HEURISTIC_PATTERNS,
    RULE_PATTERNS,
    Candidate,
    find_candidates,
)
from marquee.operators.ranking import top_n

_FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)
_EXCERPT_CHARS = 80
_MAX_EXCERPTS = 1000

_HEX_ALPHABET = string.digits + "abcdef"
_BASE62_ALPHABET = string.ascii_letters + string.digits
# Access token prefixes of widely used services.
_TOKEN_PREFIXES = (
    "ghp_ gho_ glpat- xoxb- xoxp- sk_live_ sk- AIza ya29. hf_ npm_ pypi- SG.".split()
)
# Names that credentials are commonly assigned to.
_SECRET_NAMES = (
    "password passwd pwd db_pass passphrase secret client_secret secret_key api_key apikey "
    "access_key private_key token auth_token auth credentials"
).split()
# Credential placeholders used in templates and documentation.
_PLACEHOLDER_VALUES = (
    "changeme required optional missing incorrect undefined redacted ******** xxxxxxxxxx "
    "<password> [hidden] your-key-here YOUR_API_KEY {{secret}} os.environ[ getpass()"
).split()
# Common source code words, used to generate identifiers and paths.
_COMMON_WORDS = (
    "user account session request response config client server handler manager service default "
    "value index cache buffer stream table record build release test data file path name example "
    "mail admin static image report update create delete get set load parse main public docs"
).split()


def bootstrap_findings(
    docs: DataFrame, num_synthetic: int = 12_000, seed: int = 42, text_col: str = "text"
) -> DataFrame:
    """Return labeled findings for every rule match and for `num_synthetic` synthetic lines.

    The columns are (kind, before, value, after, is_secret). The lines are injected into up to 1,000
    excerpts sampled by hash. Null texts are skipped; with no text, an empty excerpt is used.
    """
    texts = docs.select(to_valid_text(text_col).alias("text"))
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS, lit(1))).cast("int")
        + 1
    )
    all_excerpts = texts.select(
        pmod(text_hash, _MAX_EXCERPTS),
        text_hash,
        substring("text", start, _EXCERPT_CHARS),
    )
    sampled = top_n(all_excerpts.toDF("slot", "key", "excerpt"), ["slot"], ["key"], 1)
    excerpts = sorted(row.excerpt for row in sampled.collect()) or [""]

    def label_rule_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_findings_batch(
                [
                    (candidate, True)
                    for candidate in find_candidates(batch["text"], [*RULE_PATTERNS])
                ]
            )

    def generate_findings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generators = [
                _SyntheticLineGenerator(f"{seed}:{row_id}")
                for row_id in batch["id"].to_pylist()
            ]
            lines, starts, ends, labels = zip(
                *[generator.plant(excerpts) for generator in generators]
            )
            candidates = find_candidates(pa.array(lines), [*HEURISTIC_PATTERNS])
            overlapping = [
                c for c in candidates if c.start < ends[c.row] and c.end > starts[c.row]
            ]
            yield _to_findings_batch(
                [(candidate, labels[candidate.row]) for candidate in overlapping]
            )

    synthetic = docs.sparkSession.range(num_synthetic).mapInArrow(
        generate_findings, _FINDINGS_SCHEMA
    )
    return store(
        texts.mapInArrow(label_rule_matches, _FINDINGS_SCHEMA).union(synthetic)
    )


def _to_findings_batch(labeled: list[tuple[Candidate, bool]]) -> pa.RecordBatch:
    fields = dict.fromkeys(["kind", "before", "value", "after"], pa.string())
    rows = [
        candidate._asdict() | {"is_secret": is_secret}
        for candidate, is_secret in labeled
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema(fields | {"is_secret": pa.bool_()})
    )


class _SyntheticLineGenerator(Random):
    """Generates a synthetic line from a value and the text before and after it."""

    def plant(self, excerpts: list[str]) -> tuple[str, int, int, bool]:
        """Inject a line into an excerpt and return (text, value start, value end, is_secret)."""
        is_secret = self.random() < 0.4
        before, value, after = self._secret() if is_secret else self._look_alike()
        excerpt = self.choice(
            [self.choice(excerpts), self.choice(excerpts), self._words(" ", 12)]
        )
        insert_at = self.choice([0, len(excerpt), *[len(excerpt) // 2] * 4])
        before = (excerpt[:insert_at] + self.choice("  \n") + before).lstrip()
        after = (
            after + self.choice([" ", " ", "\n", ", "]) + excerpt[insert_at:]
        ).rstrip()
        return before + value + after, len(before), len(before + value), is_secret

    def _secret(self) -> tuple[str, str, str]:
        alphabet = self.choice(
            [_BASE62_ALPHABET, _BASE62_ALPHABET + "+/", _BASE62_ALPHABET + "_-"]
        )
        key = self._text(alphabet, 20, 64)
        hex_key = self._text(_HEX_ALPHABET, 16, 64)
        prefixed_token = self.choice(_TOKEN_PREFIXES) + self._text(
            _BASE62_ALPHABET, 20, 48
        )
        token = self.choice([prefixed_token, self._jwt(), key])
        weak_password = (
            self._words("", 1).title()
            + self._text(string.digits, 1, 4)
            + self.choice("!#$%*")
        )
        password = self.choice(
            [self._text(_BASE62_ALPHABET + "!#$%&*", 8, 20), weak_password]
        )
        pem_label = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        return self.choice(
            [
                self._assigned(self.choice([token, hex_key])),
                self._assigned(password),
                self._login(password),
                self._block(pem_label),
                (
                    self.choice(["Authorization: Bearer ", "Bearer ", "--token "]),
                    token,
                    "",
                ),
                ("", token, ""),
                ("", self.choice(_TOKEN_PREFIXES) + key, ""),
            ]
        )

    def _look_alike(self) -> tuple[str, str, str]:
        env_var = self._words("_", 2).upper()
        placeholder = self.choice(
            [*_PLACEHOLDER_VALUES, *[f"${{{env_var}}}", f"${env_var}"] * 3]
        )
        name = self.choice(
            [self._words(self.choice("_-."), 3), self._words("_", 3).upper()]
        )
        camel_case = self._words(" ", 4).title().replace(" ", "")
        number = self._text(string.digits, 0, 3)
        host = f"{self._words('', 1)}{number}.{self._words('.', 2)}.{self.choice(['com', 'org'])}"
        email_prefix = f"{self._text(string.ascii_lowercase, 3, 9)}.{number}@"
        path = f"/{self._words('/', 3)}{number}{self.choice(['', '.html', '.py', '.tar.gz'])}"
        timestamp = "-".join(
            self._text(string.digits, size, size) for size in (4, 2, 2, 6)
        )
        blob = self._text(_BASE62_ALPHABET + "+/", 40, 120)
        blob_prefix = self.choice(
            ["data:image/png;base64,", 'integrity="sha384-', "ssh-rsa "]
        )
        digest_prefix = self.choice(
            ["commit ", "sha256:", "md5 ", "checksum = ", "id=", ""]
        )
        return self.choice(
            [
                self._assigned(placeholder),
                self._assigned(
                    self.choice([name, self._words("", 1), f"self.{camel_case}"])
                ),
                self._login(self.choice([placeholder, "password", "pass"])),
                self._block(
                    self.choice(["PUBLIC KEY", "CERTIFICATE", "PGP SIGNATURE"])
                ),
                (
                    "",
                    self.choice(
                        [name, camel_case, camel_case[0].lower() + camel_case[1:]]
                    )
                    + number,
                    "",
                ),
                (self.choice(["", email_prefix]), host, ""),
                self.choice([("https:", f"//{host}{path}", ""), ("", path, "")]),
                (
                    "",
                    self.choice(
                        [timestamp, f"{name}-{timestamp}", f"{name}-1.{number}.0"]
                    ),
                    "",
                ),
                (digest_prefix, self._text(_HEX_ALPHABET, 16, 23), ""),
                (
                    digest_prefix,
                    str(uuid.UUID(int=self.getrandbits(128), version=4)),
                    "",
                ),
                (blob_prefix, blob, ""),
            ]
        )

    def _assigned(self, value: str) -> tuple[str, str, str]:
        name = self.choice(_SECRET_NAMES)
        quote = self.choice(["", "", '"', "'"])
        name = self.choice(
            [name, name.upper(), name.title().replace("_", ""), f'"{name}"']
        )
        return name + self.choice(["=", " = ", ": ", ":", " is "]) + quote, value, quote

    def _login(self, password: str) -> tuple[str, str, str]:
        scheme = self.choice(["https", "postgres", "mysql", "redis", "mongodb", "ftp"])
        return f"{scheme}://{self._words('', 1)}:", password, f"@{self._words('.', 2)}"

    def _block(self, pem_label: str) -> tuple[str, str, str]:
        body = self._text(_BASE62_ALPHABET + "+/", 64, 64)
        return f"-----BEGIN {pem_label}-----\n", body, f"\n-----END {pem_label}-----"

    def _jwt(self) -> str:
        header_and_payload = [
            {"alg": "HS256", "typ": "JWT"},
            {"sub": self._text(string.digits, 4, 10)},
        ]
        parts = [
            *(json.dumps(obj).encode() for obj in header_and_payload),
            self.randbytes(32),
        ]
        return ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
        )

    def _text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _words(self, separator: str, max_words: int) -> str:
        return separator.join(
            self.choices(
                _COMMON_WORDS, k=self.randint(max(max_words - 1, 1), max_words)
            )
        )
