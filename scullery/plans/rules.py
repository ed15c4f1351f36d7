"""Cleaning rules for inspection records.

A rule normalizes a field or sets it to null. It never imputes a value and never rejects a row.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from scullery.functions.parsing import parse_number, parse_time
from scullery.functions.text import (
    digits_only,
    empty_to_null,
    null_unless_in,
    null_unless_matches,
    contains_ignore_case,
    split_once,
    squish,
    trim,
)
from scullery.operators.rules import Columns, Rule, Step, rule
from scullery.schema import BOROUGHS, CRITICAL_FLAGS, GEOGRAPHY_CODES, GRADES

# The city's bounding box, in degrees.
LATITUDE_RANGE = (40.4, 41.0)
LONGITUDE_RANGE = (-74.3, -73.6)

# Formats and sentinel values used in the source data.
PERMIT_ID_PATTERN = "[0-9]+"
ZIPCODE_PATTERN = "[0-9]{5}"
NOT_YET_INSPECTED = "1900-01-01"
PROGRAM_SEPARATOR = " / "
CLOSURE_PHRASE = "closed by dohmh"


@rule(camis=trim)
def permit_id(camis: Column) -> Columns:
    """Null out IDs that are not all digits. IDs stay strings because leading zeros are significant."""
    return {"camis": null_unless_matches(camis, PERMIT_ID_PATTERN)}


@rule(dba=squish)
def restaurant_name(dba: Column) -> Columns:
    """Normalize whitespace and uppercase the restaurant name."""
    return {"dba": F.upper(dba)}


@rule(boro=trim)
def borough(boro: Column) -> Columns:
    """Null out values that do not exactly match one of the five boroughs."""
    return {"boro": null_unless_in(boro, BOROUGHS)}


@rule(building=squish)
def house_number(building: Column) -> Columns:
    """Normalize whitespace and uppercase the house number."""
    return {"building": F.upper(building)}


@rule(street=squish)
def street_name(street: Column) -> Columns:
    """Normalize whitespace and uppercase the street name."""
    return {"street": F.upper(street)}


@rule(zipcode=trim)
def postal_code(zipcode: Column) -> Columns:
    """Null out zip codes that are not exactly five digits, without padding or truncating."""
    return {"zipcode": null_unless_matches(zipcode, ZIPCODE_PATTERN)}


@rule(phone=digits_only)
def phone_number(phone: Column) -> Columns:
    """Format ten-digit numbers as ``ddd-ddd-dddd``, ignoring punctuation, and null out the rest."""
    formatted = F.concat_ws(
        "-", phone.substr(1, 3), phone.substr(4, 3), phone.substr(7, 4)
    )
    return {"phone": F.when(F.length(phone) == 10, formatted)}


@rule(cuisine_description=squish)
def cuisine(cuisine_description: Column) -> Columns:
    """Normalize whitespace in the cuisine, preserving the source spelling and case."""
    return {"cuisine_description": cuisine_description}


@rule(inspection_date=parse_time)
def inspection_time(inspection_date: Column) -> Columns:
    """Replace the sentinel date with null and flag the row as ``is_uninspected``."""
    is_uninspected = inspection_date.eqNullSafe(
        F.lit(NOT_YET_INSPECTED).cast("timestamp_ntz")
    )
    return {
        "inspection_date": F.when(~is_uninspected, inspection_date),
        "is_uninspected": is_uninspected,
    }


@rule(inspection_type=partial(split_once, separator=PROGRAM_SEPARATOR))
def program_and_type(inspection_type: Column) -> Columns:
    """Split ``program / type`` on the first separator. Without one, the whole value is the program."""
    program, type_name = (
        empty_to_null(F.get(inspection_type, index)) for index in (0, 1)
    )
    return {"inspection_program": program, "inspection_type": type_name}


@rule(action=squish)
def action_taken(action: Column) -> Columns:
    """Flag closures and re-closures as ``is_closed``."""
    return {"action": action, "is_closed": contains_ignore_case(action, CLOSURE_PHRASE)}


@rule(score=parse_number)
def inspection_score(score: Column) -> Columns:
    """Null out negative scores. Missing scores stay null because zero is the best score."""
    return {"score": F.when(score >= 0, score)}


@rule(grade=trim)
def inspection_grade(grade: Column) -> Columns:
    """Uppercase the grade and null out unknown values."""
    return {"grade": null_unless_in(F.upper(grade), GRADES)}


@rule(grade_date=parse_time, record_date=parse_time)
def secondary_dates(grade_date: Column, record_date: Column) -> Columns:
    """Parse the dates without further validation: they have no sentinel and may be in the future."""
    return {"grade_date": grade_date, "record_date": record_date}


@rule(violation_code=squish)
def cited_code(violation_code: Column) -> Columns:
    """Normalize whitespace in the code, preserving case. Null means the inspection had no violations."""
    return {"violation_code": violation_code}


@rule(violation_description=squish)
def cited_wording(violation_description: Column) -> Columns:
    """Normalize whitespace in the description, without changing case or truncating."""
    return {"violation_description": violation_description}


@rule(critical_flag=trim)
def criticality(critical_flag: Column) -> Columns:
    """Validate the flag and derive ``is_critical``, which is null if the flag is unknown or not applicable."""
    is_critical = F.when(critical_flag == "Critical", True).when(
        critical_flag == "Not Critical", False
    )
    return {
        "critical_flag": null_unless_in(critical_flag, CRITICAL_FLAGS),
        "is_critical": is_critical,
    }


@rule(latitude=parse_number, longitude=parse_number)
def coordinates(latitude: Column, longitude: Column) -> Columns:
    """Null out both coordinates unless the point is in the city's bounding box, since one alone is unusable."""
    in_city = latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)
    return {
        "latitude": F.when(in_city, latitude),
        "longitude": F.when(in_city, longitude),
    }


@rule(**dict.fromkeys(GEOGRAPHY_CODES, trim))
def geography_codes(**codes: Column) -> Columns:
    """Strip the ``.0`` suffix left by numeric exports, and null out empty or zero (unknown) codes."""
    return {
        name: F.when(code.isin("", ".0", "0", "0.0"), None)
        .when(code.endswith(".0"), F.left(code, F.length(code) - 2))
        .otherwise(code)
        for name, code in codes.items()
    }


STANDARD_RULES = (
    permit_id,
    restaurant_name,
    borough,
    house_number,
    street_name,
    postal_code,
    phone_number,
    cuisine,
    inspection_time,
    program_and_type,
    action_taken,
    inspection_score,
    inspection_grade,
    secondary_dates,
    cited_code,
    cited_wording,
    criticality,
    coordinates,
    geography_codes,
)


def with_date_formats(rules: Sequence[Step], formats: Sequence[str]) -> list[Step]:
    """Return the rules with each timestamp parser extended to also accept ``formats``."""
    extended_parser = partial(parse_time, other_formats=formats)
    return [
        (
            Rule(
                {
                    name: extended_parser if fn is parse_time else fn
                    for name, fn in step.reads.items()
                },
                step.derive,
            )
            if formats and isinstance(step, Rule) and parse_time in step.reads.values()
            else step
        )
        for step in rules
    ]
