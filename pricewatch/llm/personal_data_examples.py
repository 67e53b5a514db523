"""Made-up examples of personal data and of look-alikes, to train a classifier.

Nothing here belongs to anybody: numbers and names are drawn at random. Each example is
a short text with one span; its kind says what it is, and look-alikes have none.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

HEX, MIXED = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
FILLER = "the a report was sent on monday and we will see how it goes with more of this und der nicht les pour que los una".split()

# Shapes of spans: # is a digit, ~h40 forty hexadecimal digits (~H40 in capitals), ~m32 as many
# mixed characters, ~n a name, ~N one in capitals, ~i an account number with valid check digits.
SHAPES = {
    "secret": ["~h40", "~m32", "~H40", "~m24", "~h32", "~m20", "~h64", "~m40"],
    "local_phone": ["0## #######", "(###) ###-####", "0###/######", "###-###-####", "0#### ######", "###.###.####", "0# ## ## ## ##", "9## ### ###"],
    "account": ["~i"],
    "identity": ["###-##-####", "## ### ###", "### ## ####", "###-###-###"],
    "spelled_email": ["~n at ~n dot com", "~n [at] ~n [dot] org", "~n (at) ~n.net", "~n at ~n dot de"],
}
# What stands before them, in English, German, French and Spanish.
CONTEXTS = {
    "secret": ['token = "', "api_key: ", "secret=", 'password = "', "Bearer ", "Passwort: ", "mot de passe : ", "contraseña: ",
               "auth key ", "Zugangsschlüssel ", "clé secrète : ", "clave: ", "credentials ", "access_token=", "Kennwort lautet ", "jeton "],
    "local_phone": ["tel. ", "phone ", "call ", "fax: ", "mobile ", "Telefon: ", "Rufnummer ", "téléphone : ", "teléfono ", "dial ",
                    "Handy ", "appelez le ", "llame al ", "ring me on ", "Mobil: ", "portable : "],
    "account": ["IBAN ", "transfer to ", "Konto ", "compte ", "cuenta ", "bank account: ", "Überweisung an ", "virement : "],
    "identity": ["SSN ", "social security ", "tax id ", "passport no ", "Steuernummer ", "sécurité sociale ", "pasaporte ", "Ausweis "],
    "spelled_email": ["mail ", "write to ", "contact ", "E-Mail: ", "schreib an ", "écrivez à ", "correo: ", "reach us: "],
}
# Look-alikes: what stands before, and shapes that mean nothing there.
OTHERS = [
    ("commit ", "~h40"), ("sha256 ", "~h64"), ("file ", "IMG_########_######.jpg"), ("https://x.example/", "~m24"), ("hash: ", "~h32"),
    ("", "~n-~n-~n-####"), ("https://", "~n.example.com/~n/####"), ("", "~n/~n/~n.v#"), ("ISBN ", "978-#-##-######-#"),
    ("order ", "########"), ("order no. ", "####-####-##"), ("", "################"), ("", "20##-0#-1#"), ("", "1#.0#.20##"),
    ("", "#### ####"), ("", "########"), ("", "###.###.##"), ("from ", "19## - 20##"), ("version ", "##.##.##"),
    ("article ", "###-##-####"), ("ref ", "(##) ####"), ("", "AB## #### #### ####"), ("SKU ", "XK##~N~N~N"), ("score ", "##-##-##"),
    ("page ", "### ### ###"), ("look ", "~n at ~n. so"), ("we met ", "~n at ~n. and"), ("", "~n at ~n dot by"), ("revision ", "~h40"),
    ("Bestellung ", "####-####-##"), ("checksum ", "~h32"), ("Seite ", "### ### ###"), ("image ", "~n_########_####.png"),
    ("référence ", "##-###-####"), ("Artikel ", "###-##-####"), ("pedido ", "########"), ("im Jahr ", "19## - 20##"), ("Datum ", "1#.0#.20##"),
    ("", "~n.~n.~n.####"), ("digest ", "~h64"),
]
PARTS = {"train": (0, 1), "tune": (2,), "test": (3,)}


def account_number(draw: random.Random) -> str:
    """A number whose check digits leave remainder 1 by 97, in groups of four."""
    country, body = draw.choice(["DE", "FR", "ES", "AT"]), "".join(draw.choices("0123456789", k=18))
    check = 98 - int(body + "".join(str(int(c, 36)) for c in country) + "00") % 97
    number = f"{country}{check:02}{body}"
    return " ".join(number[i:i + 4] for i in range(0, len(number), 4))


def filled(template: str, draw: random.Random) -> str:
    out, i = [], 0
    while i < len(template):
        two = template[i:i + 2]
        if two in ("~h", "~H", "~m"):
            text = "".join(draw.choices(MIXED if two == "~m" else HEX, k=int(template[i + 2:i + 4])))
            out.append(text.upper() if two == "~H" else text)
            i += 4
        elif two in ("~n", "~N", "~i"):
            name = "".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8)))
            out.append(account_number(draw) if two == "~i" else name.upper()[:4] if two == "~N" else name)
            i += 2
        else:
            out.append(draw.choice("0123456789") if template[i] == "#" else template[i])
            i += 1
    return "".join(out)


def patterns(part: str) -> list[tuple[str | None, str, str]]:
    """``kind, before, shape`` of a part: ``train``, ``tune`` or ``test``.

    Every context and every look-alike belongs to one part only. So do the shapes of kinds
    that have more than four, so those tested were never trained on.
    """
    def of_part(found: list) -> list:
        return [x for i, x in enumerate(found) if i % 4 in PARTS[part]]

    known = [(kind, before, shape) for kind, contexts in CONTEXTS.items() for before in of_part(contexts)
             for shape in (of_part(SHAPES[kind]) if len(SHAPES[kind]) > 4 else SHAPES[kind])]
    others = [(None, *other) for other in of_part(OTHERS)]
    return known + others * (len(known) // len(others) + 1)


def examples(seed: int, size: int, part: str = "train") -> Iterator[tuple[str, set[tuple[str, int, int]]]]:
    """``size`` texts of a part, each with the set of its spans ``(kind, start, end)``; look-alikes have none."""
    draw, found = random.Random(seed), patterns(part)
    for n in range(size):
        kind, before, shape = found[n % len(found)]
        after = '"' if before.endswith('"') else ""
        before = " ".join(draw.choices(FILLER, k=draw.randint(0, 5))) + " " + before
        span = filled(shape, draw)
        text = before + span + after + " " + " ".join(draw.choices(FILLER, k=3))
        yield text, {(kind, len(before), len(before) + len(span))} if kind else set()
