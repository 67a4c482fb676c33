"""Per-script (writing system) reference data for PII detection and surrogate generation."""

from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, FAMILY)


@dataclass(frozen=True)
class Script:
    """A cased alphabet, identified by its Unicode script `name`. Word lists are space-separated.

    `given_names` and `titles` are keyed by name kind, with gender-neutral titles under `FAMILY`.
    `endings` maps each kind to the suffix used for synthetic names. `feminine_endings` holds
    (masculine, feminine) pairs of family name suffixes.
    """

    name: str
    vowels: str
    consonants: str
    endings: dict[str, str]
    given_names: dict[str, str]
    titles: dict[str, str]
    feminine_endings: tuple[tuple[str, str], ...] = ()


# Common given names and titles. Callers that need broader coverage can pass custom scripts.
LATIN = Script(
    name="Latin",
    vowels="aeiou",
    consonants="bcdfghjklmnprstvwz",
    endings={FEMALE: "na", MALE: "rd", FAMILY: "ner"},
    given_names={
        FEMALE: "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Julia Katharina Laura Linda Lucía Maria Marie Mary María Monika Olivia Sabine Sarah Sophie Susan Ursula",
        MALE: "Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John José Juan Jürgen Klaus "
        "Louis Manuel Michael Miguel Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
    },
    titles={
        FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta",
        MALE: "Herr Herrn Monsieur Mr Señor Sir Sr",
        FAMILY: "Doctor Dr Prof Professor",
    },
)
CYRILLIC = Script(
    name="Cyrillic",
    vowels="аеиоу",
    consonants="бвгдзклмнпрстф",
    endings={FEMALE: "ра", MALE: "слав", FAMILY: "нов"},
    given_names={
        FEMALE: "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    },
    titles={
        FEMALE: "Госпожа госпожа",
        MALE: "Господин господин",
        FAMILY: "Доктор доктор",
    },
    feminine_endings=(("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")),
)
GREEK = Script(
    name="Greek",
    vowels="αεηιο",
    consonants="βγδθκλμνπρτφχ",
    endings={FEMALE: "νη", MALE: "νης", FAMILY: "πουλος"},
    given_names={
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία",
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    },
    titles={FEMALE: "Κυρία κυρία", MALE: "Κύριος κύριος", FAMILY: "Δρ"},
    feminine_endings=(("ος", "ου"),),
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)
