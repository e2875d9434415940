"""Member columns shared by the membership reports, and the layout fields they map to.

Only member reports depend on these names; ingestion and validation never do.
"""

MEMBER_FIELDS = {
    "member_id": "memberId",
    "group_id": "groupId",
    "family_id": "familyId",
    "first_name": "firstName",
    "last_name": "lastName",
    "relationship": "relationship",
    "sex_code": "sexCode",
    "date_of_birth": "dateOfBirth",
    "social_security_number": "socialSecurityNumber",
    "address1": "address1",
    "country": "country",
    "family_type": "familyType",
    "phone_number": "phoneNumber",
    "effective_date": "effectiveDate",
    "termination_date": "terminationDate",
    "plan": "plan",
}
MEMBER_COLUMNS = list(MEMBER_FIELDS)
DATE_COLUMNS = ["date_of_birth", "effective_date", "termination_date"]
DATE_FIELDS = [MEMBER_FIELDS[column] for column in DATE_COLUMNS]

# A coverage period is identified by its member and effective date.
COVERAGE_KEY = ["member_id", "effective_date"]
SUBSCRIBER_RELATIONSHIP = "1"

# Among rows with the same key, the latest record has the highest values in these columns.
FEED_ORDER = ["file_date", "received_at", "line_id"]
ENROLLMENT_ORDER = ["loaded_at", "enrollment_id"]
