"""Lowercase gazetteers (word lists) for PII detection."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    adam alejandro alexander alice amanda ana andrea andreas andrew anna anne anthony antonio barbara brian camille
    carlos carmen carol catherine charles christian christine christopher claire claudia daniel david diego elena
    elizabeth emily emma eric francisco françois frank george hannah hans helen isabel isabelle jacques james jane
    javier jean jennifer jessica john jorge joseph josé juan julia jürgen karen katharina kevin klaus laura linda
    lisa louis lucas lucía luis lukas manuel margaret maria marie mark martin mary maría matthew michael michel
    michelle miguel monika nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre rachel
    richard robert rosa sabine sandra sarah sofia sophie stefan steven susan thomas ursula william wolfgang
    """.split())

# Common family names in the same languages.
FAMILY_NAMES = frozenset("""
    adams allen anderson baker bauer becker bernard brown campbell chen clark davis díaz dubois durand evans
    fernández fischer fournier garcia garcía girard gonzalez gonzález green gómez hall harris hernandez hernández
    hill hoffmann jackson johnson jones khan kim king koch kumar laurent lee lefebvre leroy lewis lopez lópez martin
    martinez martínez meyer miller moore moreau moreno müller nelson nguyen patel petit pérez richter roberts
    robinson rodriguez rodríguez roux ruiz schmidt schneider schulz scott simon singh smith sánchez taylor thomas
    thompson torres wagner walker wang weber white williams wilson wright young
    """.split())

# Words that, when capitalized, indicate an organization, place, product or role rather than a person.
NON_PERSON_WORDS = frozenset("""
    academy agency airport association avenue bank bridge center centre church city college commons company
    corporation council county department foundation gmbh group hospital hotel inc institute island lake library
    licence license ltd memorial ministry museum national park press prize public river road school society software
    square stadium state station street theatre university version
    """.split())

# Honorifics that precede a name.
TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sir sr sra".split()
)

# English street name suffixes.
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)

# The most common top-level domains.
TOP_LEVEL_DOMAINS = frozenset(
    "at au be ca ch co com de edu es eu fr gov in info io it jp mx net nl org uk us".split()
)

# Card number prefixes of the major card networks.
CARD_PREFIXES = (
    "22",
    "23",
    "24",
    "25",
    "26",
    "27",
    "30",
    "34",
    "35",
    "36",
    "37",
    "4",
    "5",
    "6011",
    "62",
    "65",
)

# Context keywords that typically precede each PII type.
CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail mailto reach write".split()),
    "ip": frozenset(
        "address client connected host ip login logged remote visitor".split()
    ),
    "card": frozenset(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank compte cuenta iban konto transfer".split()),
    "name": frozenset(
        "author contact customer dear name named nom nombre patient regards signed sincerely".split()
    ),
    "address": frozenset(
        "address deliver home live lives living moved resides ship".split()
    ),
}

# Context keywords indicating that the following number or name is not PII.
NEGATIVE_CONTEXT_KEYWORDS = frozenset("""
    build chapter doi edition firmware invoice isbn item model netmask order part product release revision section
    serial sku ticket timestamp total tracking version
    """.split())
