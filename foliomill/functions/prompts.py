"""LLM instructions and the column expression that builds prompts from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the instruction and the page text.
CONTEXT_MARKER = " \n\nCONTEXT: "

# Instruction for extracting a page's primary character.
PRIMARY_CHARACTER_PROMPT = (
    "In the following CONTEXT there is a primary character. Identify the primary character. "
    "Return only the primary character's name using only json in the following format : "
    "{'firstname': [First Name], 'lastname': [Last Name]}."
)

ALL_PEOPLE_PROMPT = (
    "List every person that the following CONTEXT introduces, in order. Return only json in the following "
    'format: {"people": [{"firstname": "...", "lastname": "..."}]}.'
)

DATE_AND_AMOUNT_PROMPT = (
    "Copy the date and the amount that the following CONTEXT states, or null if it states none. "
    'Return only json in the following format: {"doc_date": "YYYY-MM-DD", "amount": "0.00"}.'
)

ALL_DATES_AND_AMOUNTS_PROMPT = (
    "Copy every date and every amount that the following CONTEXT states, repeats too. "
    'Return only json in the following format: {"doc_date": ["YYYY-MM-DD"], "amount": ["0.00"]}.'
)


def prompt(context: Column, instruction: str = PRIMARY_CHARACTER_PROMPT) -> Column:
    """Concatenate the instruction and the full, unmodified context. Return null if the context is null."""
    return F.concat(F.lit(instruction + CONTEXT_MARKER), context)
