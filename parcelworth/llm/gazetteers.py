"""Lowercase gazetteers for the PII labeling functions."""


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = _to_word_set("""
    alice ana andreas andrew anna antonio barbara camille carlos carmen charles claire daniel david
    elizabeth emily emma george hans helen isabel jacques james jane javier jean jennifer john jose
    joseph juan julia karen karl klaus laura linda louis lucia luis manuel maria marie mark mary
    matthew michael michel miguel monika nathalie nicolas olivia patricia paul pedro peter petra
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """)
SURNAMES = _to_word_set("""
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fischer garcia
    gomez gonzalez harris hoffmann jackson johnson jones laurent lee leroy lewis lopez martin
    martinez meyer miller moore moreau perez petit rodriguez sanchez schmidt schneider schulz smith
    taylor thompson wagner walker weber white williams wilson
    """)
# Words indicating that a capitalised word pair is a place, organisation or greeting, not a person.
NAME_STOPWORDS = _to_word_set("""
    airport avenue bank city college company county dear hello hospital hotel inc lake library
    license ltd museum public river road school street the university
    """)
STREET_TYPES = _to_word_set(
    "ave avenue blvd boulevard court ct dr drive lane ln pl place rd road square st street way"
)
TOP_LEVEL_DOMAINS = _to_word_set(
    "au ca ch com de edu es eu fr gov info io it net nl org uk us"
)
# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = _to_word_set(
    "abuse admin info noreply postmaster sales support webmaster"
)
# Area codes of North American toll-free numbers.
TOLL_FREE_CODES = _to_word_set("800 833 844 855 866 877 888")
# Issuer identification number (IIN) prefixes of the major card networks.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
# Prefixes of private or reserved IPv4 addresses, which do not identify a person.
RESERVED_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Context keywords that indicate each PII type.
CONTEXT_KEYWORDS = {
    "email": _to_word_set("contact courriel correo email mail reach write"),
    "ip": _to_word_set("address client connected host ip login"),
    "card": _to_word_set(
        "amex card carte credit debit karte mastercard paid tarjeta visa"
    ),
    "phone": _to_word_set("call cell fax mobile phone reach tel telefon telephone"),
    "national_id": _to_word_set("security social ssn taxpayer"),
    "name": _to_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name patient signed sr sra"
    ),
    "address": _to_word_set("address deliver home lives resides ship"),
}
# Context keywords that indicate a non-personal identifier, such as an order or version number.
NEGATIVE_CONTEXT_KEYWORDS = _to_word_set(
    "build invoice isbn model order part release serial sku tracking version"
)
