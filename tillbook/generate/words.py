"""Word lists and name generators for synthetic data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.draws import RowRandom, word_array

# Units, sizes and order statuses used by the restaurant chain's source systems.
UNITS = ("kg", "liters", "grams", "ml", "pieces")
SIZES = ("Small", "Medium", "Large", "Family")
STATUSES = ("Pending", "Preparing", "Completed", "Cancelled")

# Reserved test domains and an unassigned country code, so no synthetic contact is reachable.
MAIL_DOMAINS = (
    "brookpost.test",
    "fernmail.test",
    "kestrelbox.test",
    "mossletter.test",
    "pebble.test",
    "wickerinbox.test",
)
COUNTRY_CODE = "999"

BRAND = "Emberhouse"
STREET_TYPES = ("Street", "Road", "Lane", "Square", "Avenue", "Quay")
CATEGORIES = ("Everyday", "Greens", "Grill", "Coast", "Seasonal", "Chef's Table")
DISHES = (
    "Flatbread",
    "Calzone",
    "Deep Pan",
    "Thin Crust",
    "Stromboli",
    "Focaccia",
    "White Pie",
    "Pinwheel",
    "Pan Bake",
)
BASE_INGREDIENTS = (
    "Anchovy",
    "Artichoke",
    "Aubergine",
    "Capers",
    "Chilli",
    "Courgette",
    "Fennel",
    "Flour",
    "Gorgonzola",
    "Honey",
    "Leek",
    "Mozzarella",
    "Oregano",
    "Passata",
    "Pesto",
    "Ricotta",
    "Rocket",
    "Salami",
    "Walnut",
    "Yeast",
)

# One syllable per hex digit. All have the same length, so the encoding is collision-free.
SYLLABLES = tuple("ba de fi go ha ke li mo na pe ri so ta ve wi zu".split())


def number_to_word(number: Column) -> Column:
    """Encode a number as a unique lowercase word."""
    syllables = word_array(SYLLABLES)
    digits = F.split(F.hex(number), "")
    return F.array_join(
        F.transform(
            digits, lambda digit: F.get(syllables, F.conv(digit, 16, 10).cast("int"))
        ),
        "",
    )


def generate_name(rng: RowRandom, salt: str, capital: bool = True) -> Column:
    """Generate a random name of four to nine letters."""
    prefixes = (
        [syllable.capitalize() for syllable in SYLLABLES] if capital else SYLLABLES
    )
    return F.concat(
        rng.choice(f"{salt} start", prefixes),
        rng.choice(f"{salt} middle", SYLLABLES),
        rng.choice(
            f"{salt} end", ("", "n", "l", "ra", "th", "lin", "dor", "wick", "ndale")
        ),
    )
