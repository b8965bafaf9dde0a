"""Parse the buttons on a competition page that link to its result pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, struct, transform, when

from scentboard.functions import markup
from scentboard.functions.arrays import let_bind
from scentboard.functions.text import first_match, last_word, null_to_empty, strip
from scentboard.functions.urls import resolve_button_url

# A result button has this keyword in its text and this redirect in its onclick attribute.
BUTTON_KEYWORD = "Visa"
BUTTON_TARGET_PATTERN = r"location='([^']+)'"

# Button labels use a compound word for the search; these stems differ from the search type's name.
SEARCH_SUFFIX = "sök"
SEARCH_STEMS = {"Behållar": "Behållare", "Fordons": "Fordon"}


def extract_result_buttons(page: Column, base_url: str) -> Column:
    """Extract the result buttons, in document order, as (url, page_type, button_id, onclick)."""

    def parse_button(button: Column) -> Column:
        return let_bind(
            markup.get_attribute(button, "onclick"),
            lambda onclick: struct(
                resolve_button_url(
                    first_match(onclick, BUTTON_TARGET_PATTERN), base_url
                ).alias("url"),
                strip(markup.text_of(button)).alias("page_type"),
                null_to_empty(markup.get_attribute(button, "id")).alias("button_id"),
                onclick.alias("onclick"),
            ),
        )

    return F.filter(
        transform(markup.find_elements(page, "button"), parse_button),
        lambda button: button["url"].isNotNull()
        & button["page_type"].contains(BUTTON_KEYWORD),
    )


def parse_button_search_type(page_type: Column) -> Column:
    """The search type that a button names: ``Visa Fordonssök`` gives ``Fordon``. Null if none."""

    def normalize_stem(stem: Column) -> Column:
        case_expr = when(stem == "", None)
        for irregular_stem, search_type in SEARCH_STEMS.items():
            case_expr = case_expr.when(stem == irregular_stem, search_type)
        return case_expr.otherwise(stem)

    return let_bind(
        regexp_replace(last_word(page_type), rf"{SEARCH_SUFFIX}\z", ""), normalize_stem
    )
