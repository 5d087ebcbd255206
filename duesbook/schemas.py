"""Schemas for the association's tables, with their spreadsheet sheet names and column headers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
BALANCE = DecimalType(13, 2)
TOTAL = DecimalType(22, 2)

# Sentinel value for a missing number in cleaned tables.
MISSING = -1


def build_schema(*base: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by ``columns``. Repeating a column overrides its type."""
    types = {
        field.name: field.dataType for schema in base for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MEMBERS = build_schema(
    member_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    birth_date=TEXT,
    gender=TEXT,
    member_type=TEXT,
    street=TEXT,
    postcode=LONG,
    city=TEXT,
)
PAYMENTS = build_schema(member_id=LONG, amount=MONEY, period=INT, paid_date=DATE)
FEES = build_schema(member_type=TEXT, period=INT, fee=MONEY, age_group=TEXT)
FEE_DRAFTS = build_schema(build_schema(draft_id=LONG), FEES)
WORKBOOKS = build_schema(
    workbook_id=LONG,
    club_id=LONG,
    file_name=TEXT,
    uploaded_at=TIMESTAMP,
    file_bytes=BinaryType(),
)
MEMBER_CHANGES = build_schema(
    build_schema(change_id=LONG, changed_at=TIMESTAMP, change_type=TEXT),
    MEMBERS,
    merged_into=LONG,
)
PAYMENT_FEED = build_schema(
    build_schema(message_id=LONG, booked_at=TIMESTAMP), PAYMENTS
)
REVIEWED_PAIRS = build_schema(
    review_id=LONG,
    reviewed_on=DATE,
    member_id_a=LONG,
    member_id_b=LONG,
    same_person=BOOLEAN,
)

TABLES = {
    "members": MEMBERS,
    "payments": PAYMENTS,
    "fees": FEES,
    "fee_drafts": FEE_DRAFTS,
    "workbooks": WORKBOOKS,
    "member_changes": MEMBER_CHANGES,
    "payment_feed": PAYMENT_FEED,
    "reviewed_pairs": REVIEWED_PAIRS,
}

DATED_MEMBERS = build_schema(MEMBERS, birth_date=DATE)
MEMBER_DETAIL_COLUMNS = [name for name in MEMBERS.names if name != "member_id"]

REPORT = build_schema(
    paid_date=DATE,
    period=INT,
    member_id=LONG,
    birth_date=DATE,
    age=INT,
    age_group=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    street=TEXT,
    postcode=LONG,
    city=TEXT,
    registered_type=TEXT,
    expected_type=TEXT,
    wrong_type=BOOLEAN,
    fee=MONEY,
    amount=MONEY,
    wrong_amount=BOOLEAN,
    balance=BALANCE,
)

# The sheet names of a club's workbook.
MEMBER_SHEET = "Medlemmer"
PAYMENT_SHEET = "Betalinger"
FEE_SHEET = "Kontingent"
SHEETS = {MEMBER_SHEET: MEMBERS, PAYMENT_SHEET: PAYMENTS, FEE_SHEET: FEES}

# Maps each column name to its Norwegian header in uploaded and exported club workbooks.
SHEET_HEADERS = {
    "member_id": "Medlemsnummer",
    "first_name": "Fornavn",
    "last_name": "Etternavn",
    "birth_date": "Fødselsdato",
    "gender": "Kjønn",
    "member_type": "Medlemstype",
    "street": "Gateadresse",
    "postcode": "Postnummer",
    "city": "Poststed",
    "amount": "Beløp",
    "period": "Periode",
    "paid_date": "Innbetalt_dato",
    "fee": "Kontingent",
    "age_group": "Aldersgruppe",
    "age": "Alder",
    "registered_type": "MedlemstypeGammel",
    "expected_type": "MedlemstypeNy",
    "wrong_type": "FeilMedlemstype",
    "wrong_amount": "FeilBetaling",
    "balance": "Tilbakebetaling",
}
