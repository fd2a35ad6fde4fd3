"""Generate synthetic labelled examples for the secret tagger, since real secrets can't be shared.

Random credentials in common formats and similar-looking non-secrets are inserted into corpus
passages and small configuration files. All values are randomly generated.
"""

import random
import re
from base64 import b64encode
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In a template, <h32> expands to 32 characters from alphabet h, and <m8-16> to 8-16 from m.
ALPHABETS = {
    "d": digits,
    "l": ascii_lowercase,
    "L": ascii_uppercase,
    "h": digits + "abcdef",
    "H": digits + "ABCDEF",
    "u": digits + ascii_uppercase,
    "m": digits + ascii_letters,
    "b": digits + ascii_letters + "+/",
    "w": digits + ascii_letters + "-_",
    "p": "!#$%&*@",
}
SLOT_PATTERN = re.compile(r"<([a-zA-Z])(\d+)(?:-(\d+))?>")

# Formats that are secrets in any context.
KNOWN_SECRET_FORMATS = [
    "AKIA<u16>",
    "ASIA<u16>",
    "AIza<w35>",
    "ghp_<m36>",
    "glpat-<w20>",
    "sk-<m32-48>",
    "sk_live_<m24>",
    "xoxb-<d11>-<d12>-<m24>",
    "eyJ<w17-33>.eyJ<w30-80>.<w43>",
    "<h32>",
    "<h40>",
    "<h64>",
    "<b42>==",
    "<m32-48>",
]
# Formats that can only be identified as secrets from their context.
GENERIC_SECRET_FORMATS = [
    "<m10-24>",
    "<l5-9><d2-4>",
    "<L1><l4-8><d1-4><p1><m3-6>",
    "<H40>",
    "<b40>",
    "<h16>",
]
NON_SECRET_FORMATS = [
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<l3-14>.<d2>@mail<d1>.example.com",
    "<l3-9>.<l3-9>@example.org",
    "mailto:<l3-9><d2>@example.org",
    "http://<l3-9>.example.com:<d4>/<l3-8>",
    "+<d1-2> (<d3>) <d3>-<d4>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "https://www.example.com/<l4-9>/<l3-8>-<l3-8>-<d2-6>.html",
    "/usr/<l3-8>/<l3-8>/<l4-10>_<d1-2>.so",
    "<l3-8>_<l3-8>_<l3-12>",
    "<l3-6><L1><l3-9><L1><l3-9><L1><l3-9>",
    "<L3-8>_<L3-8>",
    "<L2-4>-<d3-6>",
    "v<d1>.<d1-2>.<d1-2>",
    "#<h6>",
    "<l5-9><d2-4>",
    "<l20-48>",
    "<L1><l15-40>",
    "<L15-40>",
    "<d1-18>",
    "true",
]
PLACEHOLDERS = [
    "${<L3-8>_<L3-8>}",
    "<<l4-9>>",
    "[REDACTED]",
    "********",
    "none",
    "null",
    "{{ <l5> }}",
]

SECRET_NAMES = (
    "password passwd pwd passphrase db_password secret client_secret secret_key token auth_token"
    " access_token api_key apiKey access_key private_key credentials"
).split()
NON_SECRET_NAMES = (
    "host port user username name email url path version id request_id timeout color date region"
    " mode phone"
).split()
# Key-value templates: NAME is replaced with the key and the first @ with the value.
ASSIGNMENT_TEMPLATES = [
    "NAME=@",
    "NAME = @",
    'NAME = "@"',
    "NAME: @",
    "NAME: '@'",
    '"NAME": "@",',
    "'NAME' => '@',",
    "<NAME>@</NAME>",
    "--NAME @",
]
SECRET_CONTEXT_TEMPLATES = [
    "Authorization: Bearer @",
    "the password is @ now",
    "my token is @.",
    "use the key @ to log in",
]
# URLs with embedded credentials, and typical formats of user-chosen passwords.
CREDENTIAL_URL_TEMPLATES = [
    "https://<l3-9>:@@<l3-9>.example.com/<l3-8>",
    "<l3-10>://<l3-9>:@@<l2-9>:<d4>",
]
PASSWORD_FORMATS = ["<m6-20>", "<l5-9><d1-4>", "<L1><l4-8><d1-4>"]
PEM_KEY_TYPES = ["", "EC ", "ENCRYPTED ", "OPENSSH ", "RSA "]
SENTENCES = [
    "The password is wrong, so reset the password and try again.",
    "Keep your token safe: a secret is something that nobody else knows.",
    "Turn the key twice, then press any key to continue.",
    "Internationalization and telecommunications were the key topics of 2019.",
]

Example = tuple[str, list[tuple[int, int]]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` texts, each with the ``(start, end)`` spans of its inserted secrets."""
    rng = random.Random(seed)
    for _ in range(count):
        if rng.random() < 0.3:
            fragments = [
                fragment
                for _ in range(rng.randint(1, 4))
                for fragment in (*_generate_assignment(rng), "\n")
            ]
        else:
            passage = rng.choice(
                passages if passages and rng.random() < 0.85 else SENTENCES
            )
            words = passage.split(" ")
            insert_at = rng.randint(0, len(words))
            fragments = [
                " ".join([*words[:insert_at], ""]),
                *_generate_snippet(rng),
                " ".join(["", *words[insert_at:]]),
            ]
        text, spans = "", []
        for fragment in fragments:
            if isinstance(fragment, _Secret):
                spans.append((len(text), len(text) + len(fragment)))
            text += fragment
        yield text, spans


class _Secret(str):
    """Marker type for a text fragment that the tagger should detect."""


def _fill_random_template(rng: random.Random, templates: Sequence[str]) -> str:
    def fill_slot(slot: re.Match) -> str:
        length = rng.randint(int(slot[2]), int(slot[3] or slot[2]))
        return "".join(rng.choices(ALPHABETS[slot[1]], k=length))

    return SLOT_PATTERN.sub(fill_slot, rng.choice(templates))


def _generate_assignment(rng: random.Random) -> list[str]:
    random_value = rng.random()
    if random_value < 0.45:
        names = SECRET_NAMES
        value = _Secret(
            _fill_random_template(
                rng, KNOWN_SECRET_FORMATS + 2 * GENERIC_SECRET_FORMATS
            )
        )
    elif random_value < 0.55:
        names = SECRET_NAMES
        value = _fill_random_template(rng, PLACEHOLDERS)
    else:
        names = NON_SECRET_NAMES
        value = _fill_random_template(rng, NON_SECRET_FORMATS)
    name = rng.choice([str, str, str.upper])(rng.choice(names))
    prefix, suffix = rng.choice(ASSIGNMENT_TEMPLATES).replace("NAME", name).split("@")
    return [prefix, value, suffix]


def _generate_private_key(rng: random.Random) -> list[str]:
    """Generate a PEM block. Its last line may be too short to look random on its own."""
    label = f"{rng.choice(PEM_KEY_TYPES)}PRIVATE KEY"
    lines = re.findall(
        ".{1,64}", b64encode(rng.randbytes(rng.randint(49, 200))).decode()
    )
    return [
        f"-----BEGIN {label}-----\n",
        _Secret("\n".join(lines)),
        f"\n-----END {label}-----",
    ]


def _generate_snippet(rng: random.Random) -> list[str]:
    random_value = rng.random()
    if random_value < 0.25:
        return _generate_assignment(rng)
    if random_value < 0.27:
        return _generate_private_key(rng)
    if random_value < 0.34:
        prefix, suffix = _fill_random_template(rng, CREDENTIAL_URL_TEMPLATES).split(
            "@", 1
        )
        return [prefix, _Secret(_fill_random_template(rng, PASSWORD_FORMATS)), suffix]
    if random_value < 0.45:
        prefix, suffix = rng.choice(SECRET_CONTEXT_TEMPLATES).split("@")
        return [
            prefix,
            _Secret(
                _fill_random_template(
                    rng, KNOWN_SECRET_FORMATS + GENERIC_SECRET_FORMATS
                )
            ),
            suffix,
        ]
    value = (
        _Secret(_fill_random_template(rng, KNOWN_SECRET_FORMATS))
        if random_value < 0.67
        else _fill_random_template(rng, NON_SECRET_FORMATS)
    )
    prefix, suffix = rng.choice(["@", "@", "@", "@.", "@,", "(@)", '"@"']).split("@")
    return [prefix, value, suffix]
