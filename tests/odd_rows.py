"""Edge-case rows for a test data folder. All users, messages and malformed records are synthetic."""

from datetime import date, timedelta

from tests.support import at, document, like, message, sheet_row, user, xml_record

T = at("2024-03-01 07:00:00")
OVERLONG_TEXT = "x" * 101
MAX_LENGTH_TEXT = "🙂" * 100
TOWN = {"plz": "01067", "ort": "Dresden"}


def later(**offset: float):
    return T + timedelta(**offset)


def request(request_id, kind, email, time=T, **payload):
    return {
        "request_id": request_id,
        "kind": kind,
        "email": email,
        "requested_at": time,
        **payload,
    }


def friend(request_id, email, friend_email, status="accepted"):
    return request(
        request_id, "friend", email, friend_email=friend_email, friend_status=status
    )


USERS = [
    user(-4, "minus@x.test", geschlecht_id=2, **TOWN),
    user(
        1,
        "Jörg@x.test",
        nachname="Alt",
        vorname="Jörg",
        telefonnummer="0351",
        geschlecht_id=1,
        **TOWN,
    ),
    user(2, " jörg@X.test\t", nachname="Doppel", geschlecht_id=99, telefonnummer="000"),
    user(
        3,
        "kim@x.test",
        nachname="Berger",
        vorname="Kim",
        geburtsdatum=date(1990, 3, 7),
        geschlecht_id=2,
        **TOWN,
    ),
    user(
        5,
        "jorg@x.test",
        nachname=" BERGER",
        vorname="kim",
        geburtsdatum=date(1990, 3, 7),
        telefonnummer="0351 ",
    ),
    user(
        6,
        "long@x.test",
        nachname=OVERLONG_TEXT,
        vorname=MAX_LENGTH_TEXT,
        plz="12345678901",
        telefonnummer="000",
    ),
    user(
        7,
        "LONG@x.test",
        geschlecht_id=7,
        strasse='a "b", \\N',
        ort="",
        hausnummer=" 07 ",
    ),
    user(8, "gone@x.test", geschlecht_id=2, created_at=None, updated_at=None, **TOWN),
    user(9, " ", geburtsdatum=date(1600, 1, 1)),
    user(10, "\u00a0"),
    user(11, "JÖRDIS@other.test", geschlecht_id=2, **TOWN),
    user(12, "leap@x.test", geschlecht_id=1, **TOWN),
]

SHEET = [
    sheet_row(
        -2,
        " JÖRG@X.TEST\u2003",
        name="Neu  , , Dr.",
        phone="+49 (0) 12-3, ４５",
        hobbies="Yoga %10%; yoga %007%",
    ),
    sheet_row(
        1,
        "jörg@x.test",
        address="Am Alten Weg\u00a012a, ０１０６７, Halle, Saale",
        gender=" W ",
        interest="MW",
    ),
    sheet_row(
        2,
        "new@x.test",
        name="Solo",
        address="Weg 12 a, 01234 Ort",
        hobbies="a %1% b %2%;c%0%;;d %-5%; d %5%",
    ),
    sheet_row(
        3,
        "NEW@x.test",
        name=", Kim",
        birthdate="7.3.1990",
        hobbies="c %90%; %5%; e % 5%; f\ng %1%; h\n%2%",
    ),
    sheet_row(
        4,
        "new@x.test",
        birthdate="31.02.1990",
        address="a\nb 1,123,",
        gender="none",
        interest="m, w",
    ),
    sheet_row(
        5,
        "kim@x.test",
        name="Anders, Kim",
        birthdate="07.03.1990\n",
        gender="Nicht Binär",
        interest="NULL",
    ),
    sheet_row(
        6,
        "kim@x.test",
        name="Berger",
        phone="keine",
        address="Platz\n5",
        hobbies="Rudern %100%; Tee %-0%",
    ),
    sheet_row(7, "heavy@x.test", hobbies="a %1%; a %101%", gender="unseen"),
    sheet_row(8, "huge@x.test", hobbies="a %2147483648%"),
    sheet_row(9, "script@x.test", hobbies="a %５%"),
    sheet_row(10, " \t", name=OVERLONG_TEXT, hobbies="a %-101%"),
    sheet_row(
        11,
        "edge@x.test",
        name=MAX_LENGTH_TEXT,
        phone="1" * 30,
        hobbies=f"{OVERLONG_TEXT} %-1%; {OVERLONG_TEXT}; b %3%",
    ),
    sheet_row(12, "phone@x.test", phone="1" * 31),
    sheet_row(13, "label@x.test", interest=OVERLONG_TEXT),
    sheet_row(14, None),
    sheet_row(
        21,
        "new@x.test",
        name='Früher "so", a\\b',
        address=" \r\n",
        workbook="_0 ä/b+c%20.xlsx",
        phone="_x000D_ & <1>",
    ),
    sheet_row(
        22,
        "cr@x.test",
        name="a\r\nb, c\rd",
        address="#1\x01",
        workbook="_0 ä/b+c%20.xlsx",
    ),
    sheet_row(23, "third@x.test", workbook="a.xlsx.old"),
    sheet_row(24, None, workbook="A.xlsx"),
]

XML = [
    xml_record(
        1,
        " KIM@x.test ",
        "Xml",
        ["a", "", "a", " b ", "Tee &amp; <![CDATA[<K>]]>", OVERLONG_TEXT],
    ),
    xml_record(2, "kim@x.test", ", Kimi", ["Yoga", "y&#111;ga", "c", "d"]),
    xml_record(3, "kim@other.test", "Nur, Xml"),
    xml_record(4, "\u00a0", "Ohne, Mail", ["lost"]),
    xml_record(5, "xmllong@x.test", hobbies=[OVERLONG_TEXT]),
    xml_record(6, "@x.test"),
    (
        7,
        "0.xml",
        "<user><hobby>outside</hobby><!-- <email>no</email> --><email>new@x.test</email><email>b</email></user>",
    ),
    (
        8,
        "0.xml",
        "<user><name>Früher, Name</name><hobbies/><hobbies><hobby>z</hobby></hobbies><email>kim@x.test</email></user>",
    ),
    (9, "b.xml", "<user><email>gone@x.test</email><hobb"),
    (10, "b.xml", None),
    (11, "a.xml", "<user/>"),
    xml_record(12, "Gone@x.test"),
]

DOCUMENTS = [
    document(
        1,
        " JÖRG@x.test",
        name="Dok, Jörg",
        phone="0351",
        createdAt="2023-03-08T00:00:00",
        updatedAt="soon",
        friends=[
            "kim@x.test",
            "KIM@x.test",
            "jörg@x.test",
            None,
            "ghost@x.test",
            "gone@x.test",
        ],
        likes=[
            like("kim@x.test", None),
            like("kim@x.test", "ok"),
            like("jorg@x.test", OVERLONG_TEXT),
            like("jorg@x.test", time="2024-02-30"),
            like("jorg@x.test", time=""),
            like("jorg@x.test", time="2020-01-01"),
            like("jörg@x.test"),
            like("ghost@x.test", time="soon"),
            like(" "),
            None,
        ],
        messages=[
            message("kim@x.test", "stored already"),
            message("kim@x.test", "first", "2024-03-01T09:00:01.5+02:00"),
            message("kim@x.test", "same key", "2024-03-01 07:00:01.500000Z"),
            message("kim@x.test", "no number", number=None),
            message("kim@x.test", "no number", number=None),
            message("jörg@x.test", None, None, 2**40),
            message("new@x.test", "🙂\n" * 20_000, "2024-03-10 02:30:00.000001"),
            message("gone@x.test", "bad", "2024-03-01 24:00:00"),
            message("gone@x.test", "bad", "2024-03-01 07:00"),
        ],
    ),
    document(
        2,
        "kim@x.test",
        friends=["jörg@x.test"],
        likes=None,
        messages=[message("kim@other.test", "")],
    ),
    document(
        3,
        "ghost@x.test",
        likes=[like("kim@x.test"), like("nobody@x.test")],
        messages=[],
    ),
    document(
        4,
        None,
        messages=[message("kim@x.test", "from nobody")],
        Likes=[like("kim@x.test")],
    ),
    (5, "a.jsonl", '{"_id": "gone@x.test", "likes": [{"liked_email": "kim@x.test"}'),
    (6, "a.jsonl", '{"_id": "kim@x.test"} trailing'),
    (7, "a.jsonl", '[{"_id": "kim@x.test"}]'),
    (8, "b.jsonl", None),
    (9, "a.jsonl", ""),
    (
        10,
        "0.jsonl",
        '{"_id": "jörg@x.test",\n"likes": [{"liked_email": "new@x.test"}]}',
    ),
]

REQUESTS = [
    friend(1, "kim@x.test", "kim@x.test"),
    friend(2, "kim@x.test", "JÖRG@x.test", OVERLONG_TEXT),
    *[friend(3, "kim@x.test", "jörg@x.test")] * 2,
    friend(4, "jörg@x.test", "kim@x.test", "declined"),
    friend(5, "jorg@x.test", "kim@x.test"),
    friend(6, "minus@x.test", "kim@x.test"),
    friend(7, "minus@x.test", "jorg@x.test", None),
    friend(8, " ", " "),
    friend(9, "ghost@x.test", "GHOST@x.test"),
    request(10, "picture", "kim@x.test", is_profile=True),
    *[request(11, "picture", "kim@x.test", picture_bytes=b"", is_profile=True)] * 2,
    request(12, "picture", "KIM@x.test", picture_link="", is_profile=True),
    request(13, "picture", "kim@x.test", picture_bytes=b"\x00\xff"),
    request(14, "picture", "kim@x.test", picture_bytes=b"\x00\xff", is_profile=False),
    request(15, "picture", None, picture_link="a", is_profile=True),
    request(
        20,
        "rectify",
        "kim@x.test",
        later(days=1),
        correction={"nachname": " Neuer ", "geschlecht": "unknown"},
    ),
    request(
        21,
        "rectify",
        "kim@x.test",
        None,
        correction={"nachname": "Älter", "ort": "Wien", "geschlecht": " divers"},
    ),
    request(
        22,
        "rectify",
        "kim@x.test",
        later(days=2),
        correction={"vorname": "Nie", "plz": "1" * 11},
    ),
    request(23, "rectify", "jörg@x.test"),
    request(24, "rectify", "ghost@x.test", correction={"ort": "Wien"}),
    request(30, "export", "jörg@x.test"),
    request(31, "export", "ghost@x.test"),
    request(32, "Export", "kim@x.test"),
    request(40, "erase", "gone@x.test", None),
    request(41, "erase", "leap@x.test", at("2024-08-01")),
    request(42, "erase", "LEAP@x.test", at("2024-02-29 03:00:00")),
    request(43, "erase", "long@x.test", at("2024-07-01")),
    request(44, "erase", " "),
    request(45, None, "jörg@x.test"),
]

# (receiver, sender, text, timestamp, conversation)
MESSAGES = [
    (3, 1, "hallo", T, 1),
    (3, 1, "copy", T, 1),
    (1, 3, "", T, 1),
    (3, 1, ' "a",\r\nb\\', later(minutes=30), 1),
    (1, 3, "\\N", later(hours=1, microseconds=1), None),
    (1, 3, None, later(hours=1, microseconds=1), None),
    (1, 1, "note", T, 1),
    (None, 1, " ", T, 1),
    (8, None, "#", None, 1),
    (12, 8, "both erased", at("2024-03-31 23:59:59.999999"), 2),
    (3, 77, "dangling", at("1969-12-31 23:59:59.5"), 2),
    (12, 1, "to erased", T, 3),
    *[(100 + n, 5, "spam", later(minutes=4 * n), 1) for n in range(17)],
    *[(100 + n, 11, "just too slow", later(minutes=60 * n / 14), 1) for n in range(15)],
]

EDGE_CASE_TABLES = {
    "profile_sheet": SHEET,
    "hobby_xml": XML,
    "activity_docs": DOCUMENTS,
    "account_requests": REQUESTS,
    "geschlecht": [
        (1, "männlich"),
        (2, "weiblich"),
        (7, "m, w"),
        (8, "divers"),
        (9, OVERLONG_TEXT),
    ],
    "hobby": [
        (1, "Yoga"),
        (2, "Rudern"),
        (4, "Moose sammeln"),
        (5, "unused"),
        (6, OVERLONG_TEXT),
    ],
    "nutzer": USERS,
    "interessiert_an": [
        (1, 2),
        (1, 2),
        (1, 7),
        (1, 10),
        (3, 1),
        (-4, 1),
        (8, 1),
        (11, 1),
        (11, 2),
        (12, 2),
        (13, 1),
    ],
    "nutzer_hobby": [
        (1, 1),
        (1, 2),
        (1, 7),
        (3, 1),
        (3, 1),
        (3, 4),
        (8, 4),
        (11, 2),
        (11, 6),
        (14, 4),
    ],
    "nutzer_hobby_praeferenz": [
        (1, 1, None),
        (1, 2, -100),
        (1, 4, 101),
        (3, 2, 40),
        (3, 7, 5),
        (12, 1, 9),
        (15, 4, 0),
    ],
    "likes": [
        (1, 3, "accepted", T),
        (3, 1, None, later(days=7)),
        (1, 1, "pending", T),
        (3, 5, OVERLONG_TEXT, None),
        (5, 3, "declined", at("2025-02-01")),
        (8, 12, "accepted", T),
        (12, 8, "accepted", T),
        (1, 77, "", T),
        (77, 1, "", later(days=7, microseconds=1)),
        (11, -4, "declined", later(seconds=1.9)),
        (-4, 11, "accepted", T),
    ],
    "stored_pictures": [
        (10, b"\xff\x00", True, None, 9),
        (9, b"", True, None, 9),
        (2, None, True, None, 9),
        (3, None, None, "link", 9),
        (4, b"\xfe\x00", False, None, 8),
        (5, b"\xff\x00", False, None, None),
    ],
    "stored_friendships": [
        (1, 3, "accepted"),
        (3, 1, "accepted"),
        (1, 1, "accepted"),
        (1, 77, "accepted"),
        (8, 11),
    ],
    "messages": [
        (message_id, *values) for message_id, values in enumerate(MESSAGES, 1)
    ],
}
