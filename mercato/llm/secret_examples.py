"""Generated lines that teach a secret scan what documents may show too rarely.

None of the values is real.  Secrets come in many shapes, so that the one shape that fills a corpus
doesn't stand for all of them; look-alikes are as long and as random: digests, ids, paths,
versions, placeholders.  Each kind of line counts the same in training.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

HEX = "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
ANY = LETTERS + LETTERS.upper() + DIGITS
SYMBOLS = "!@#$%^&*?+-_."
SYLLABLES = ("ba den fi gol ka lu mar ne os pi qua ri sun ta ver wol xi yo zen con tro ler ma ster "
             "bird green light river stone house user admin data main test image photo index").split()
SECRET_NAMES = ("password passwd pwd secret token api_key apiKey API_KEY access_key client_secret auth_token "
                "DB_PASSWORD db.password private_key credential refresh_token passphrase").split()
DIGEST_NAMES = "commit sha sha1 sha256 md5 hash digest checksum etag revision rev integrity tree parent".split()
ID_NAMES = "id uuid guid request_id trace order_id session device data-id key name".split()
PLACE_NAMES = "src href path file image url import include from open load".split()
OTHER_NAMES = "version date time build size color class title value count state at port".split()
SIGNS = ("=", " = ", ": ", ":", '="', " = '", '": "', " => ")
COUNT = 400


class Maker:
    """Random values of the shapes that secrets and their look-alikes take."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def of(self, letters: str, least: int, most: int) -> str:
        return "".join(self.pick.choices(letters, k=self.pick.randint(least, most)))

    def word(self, most: int = 3) -> str:
        return "".join(self.pick.choices(SYLLABLES, k=self.pick.randint(1, most)))

    def digest(self) -> str:
        return self.of(HEX, *[self.pick.choice((7, 12, 32, 40, 40, 64, 64, 96))] * 2)

    def uuid(self) -> str:
        text = "-".join(self.of(HEX, n, n) for n in (8, 4, 4, 4, 12))
        return text.upper() if self.pick.random() < .2 else text

    def password(self) -> str:
        word = self.word(2)
        word = self.pick.choice((word, word.title(), word.replace("o", "0").replace("e", "3")))
        tail = self.of(DIGITS, 1, 4) + self.pick.choice(("", "", self.of(SYMBOLS, 1, 2), self.of(LETTERS, 1, 3)))
        return (word + self.pick.choice(("", "", *SYMBOLS)) + tail).ljust(8, self.pick.choice(DIGITS))

    def key(self) -> str:
        return self.pick.choice((
            self.of(HEX, 16, 64), self.of(ANY, 16, 64), self.of(ANY + "+/", 24, 88) + self.pick.choice(("", "=", "==")),
            self.of(ANY + "-_", 20, 64), self.of(LETTERS + DIGITS, 16, 40), self.of(ANY + SYMBOLS, 12, 32)))

    def path(self) -> str:
        parts = [self.pick.choice((self.word(), self.of(DIGITS, 1, 4), f"{self.word()}-{self.of(DIGITS, 2, 4)}",
                                   f"{self.word()}_{self.word()}{self.of(DIGITS, 0, 2)}",
                                   f"{self.word(1)}-{self.date()}-{self.word(1)}{self.of(DIGITS, 0, 1)}"))
                 for _ in range(self.pick.randint(1, 5))]
        start = self.pick.choice(("", "", "/", "./", "../", "https://www.", "C:/"))
        return start + "/".join(parts) + self.pick.choice(("", ".jpg", ".png", ".py", ".min.js", ".html", ".tar.gz", ".csv"))

    def date(self) -> str:
        day = f"20{self.of(DIGITS, 2, 2)}-{self.of('01', 2, 2)}-{self.of('012', 2, 2)}"
        return self.pick.choice((day, day.replace("-", ""), day[:7], f"{day}T{self.of('01', 2, 2)}:{self.of('012345', 2, 2)}:00Z"))

    def version(self) -> str:
        numbers = ".".join(self.of(DIGITS, 1, 2) for _ in range(self.pick.randint(2, 4)))
        return self.pick.choice(("", "v", "^", ">=")) + numbers + self.pick.choice(
            ("", "", f"-rc{self.of(DIGITS, 1, 1)}", f"-{self.word(1)}.{self.of(DIGITS, 1, 3)}", f"+build.{self.of(DIGITS, 2, 5)}"))

    def name(self) -> str:
        words = [self.word(2) for _ in range(self.pick.randint(1, 4))]
        joined = self.pick.choice(("_", "-", ".", "")).join(words)
        return self.pick.choice((joined, joined.upper(), "".join(w.title() for w in words))) + self.of(DIGITS, 0, 3)

    def placeholder(self) -> str:
        word, name = self.word(2), self.name()
        return self.pick.choice((
            f"${{{name}}}", f"<{word}-here>", f"{{{{ {word} }}}}", f"${name}", f"os.environ['{name}']", f"get_{word}()",
            f"{name}.{word}(request)", "*" * self.pick.randint(6, 16), "x" * self.pick.randint(8, 20), "null", "None",
            "required", "undefined", "string", f"%({word})s", f"config.{word}", "true", "optional", f"your_{word}_here"))


def generated_lines(seed: int = 5) -> Iterator[tuple[str, float, str, str]]:
    """Kind, label (1: a secret), text before the value, and the value."""
    make = Maker(seed)
    some = make.pick.choice

    def named(names, value):
        return f"{make.word()} {some(names)}{some(SIGNS)}", value

    kinds = {
        "named key": (1.0, lambda: named(SECRET_NAMES, make.key())),
        "named password": (1.0, lambda: named(SECRET_NAMES, make.password())),
        "header": (1.0, lambda: (some(("Authorization: Bearer ", "authorization: Basic ", "X-Api-Key: ", "x-auth-token: ")),
                                 make.key())),
        "login in address": (1.0, lambda: (f"{some(('postgres', 'https', 'redis', 'amqp'))}://{make.word(1)}:",
                                           some((make.password, make.key))() + f"@{make.word()}.com/{make.word(1)}")),
        "digest": (0.0, lambda: named(DIGEST_NAMES, make.digest())),
        "digest in text": (0.0, lambda: (f"{some(DIGEST_NAMES)} ", make.digest())),
        "id": (0.0, lambda: named(ID_NAMES + OTHER_NAMES, make.uuid())),
        "path": (0.0, lambda: named(PLACE_NAMES, make.path())),
        "path in text": (0.0, lambda: (f"{make.word()} {make.word()} ", make.path())),
        "version or date": (0.0, lambda: named(OTHER_NAMES + ID_NAMES, some((make.version, make.date))())),
        "name": (0.0, lambda: named(ID_NAMES + OTHER_NAMES + PLACE_NAMES, make.name())),
        "name in text": (0.0, lambda: (f"{make.word()} {make.word()} ", make.name())),
        "placeholder": (0.0, lambda: named(SECRET_NAMES, make.placeholder())),
        "number": (0.0, lambda: named(ID_NAMES + OTHER_NAMES, make.of(DIGITS, 4, 20))),
    }
    for kind, (label, line) in kinds.items():
        for _ in range(COUNT):
            yield kind, label, *line()
