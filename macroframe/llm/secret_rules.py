"""Secret detection rules."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that captures a secret in ``group``. Secrets shorter than ``min_length`` are ignored.

    If ``keywords`` is set, the pattern only runs on texts that contain at least one of them (case-sensitive).
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition, so changes need no manual version bump."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8],
            "big",
            signed=True,
        )


# Generic rules: assignments to credential-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        (":", "="),
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Token formats documented by providers and standards.
_FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[\w\s+/=:,\\]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        ("PRIVATE KEY",),
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", (".eyJ",)),
    SecretRule(
        "url_password",
        r"(?<=://)[^\s:/@]{1,256}:([^\s/@]{1,256})(?=@)",
        ("://",),
        group=1,
        min_length=4,
    ),
    SecretRule(
        "authorization",
        r"\b[Aa]uthorization: *(?:Bearer|Basic) +([\w.~+/=-]{12,})",
        ("uthorization",),
        1,
    ),
    SecretRule("aws_session_key", r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)),
    SecretRule(
        "azure_storage_key",
        r"AccountKey=([A-Za-z0-9+/]{86}==)",
        ("AccountKey=",),
        group=1,
    ),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}", ("AIza",)),
    SecretRule(
        "github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})", ("_",)
    ),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}", ("glpat-",)),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    SecretRule("sendgrid_key", r"\bSG\.[\w-]{22}\.[\w-]{43}", ("SG.",)),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}\b", ("npm_",)),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}", ("pypi-",)),
)

SECRET_RULES = (*BASE_RULES, *_FORMAT_RULES)
