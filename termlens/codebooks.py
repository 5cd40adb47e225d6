"""Mappings from portal codes to their Russian display labels."""

# Education levels: bachelor, master, specialist, doctoral.
LEVELS = {1: "бакалавриат", 2: "магистратура", 3: "специалитет", 4: "аспирантура"}

# Funding: state-funded, fee-paying.
STATE_FUNDED, FEE_PAYING = 1, 2
FUNDING = {STATE_FUNDED: "бюджет", FEE_PAYING: "контракт"}

# Fallback labels for unknown or missing codes in the mart ("undefined") and in reports ("unspecified").
UNDEFINED = "не определено"
UNSPECIFIED = "не указано"

# Students by grade: failing, passing, good, excellent.
FAILING, EXCELLENT = 2, 5
GRADES = {2: "Двоечники", 3: "Троечники", 4: "Хорошисты", 5: "Отличники"}

# Years of study; codes 6 and 7 are the two years of a master's degree.
STUDY_YEARS = {
    1: "1 курс (Бак/Спец)",
    2: "2 курс (Бак/Спец)",
    3: "3 курс (Бак/Спец)",
    4: "4 курс (Бак/Спец)",
    5: "5 курс (Спец)",
    6: "1 курс (Маг)",
    7: "2 курс (Маг)",
}
STUDY_YEAR_SUFFIX = " курс"

# Activity categories, and the category for each enrolment quartile from least to most active.
LOW = "низкая"
MEDIUM = "средняя"
HIGH = "высокая"
QUARTER_CATEGORIES = {1: LOW, 2: MEDIUM, 3: MEDIUM, 4: HIGH}

# Funnel stages in order, keyed by counter column: course views, quiz views, submissions.
FUNNEL_STAGES = {
    "s_course_viewed": "Просмотры курса",
    "s_q_attempt_viewed": "Просмотры тестов",
    "s_a_submission_status_viewed": "Отправка заданий",
}


def capitalized(codebook: dict[int, str]) -> dict[int, str]:
    """Return a copy of the codebook with labels capitalized for charts."""
    return {code: label.capitalize() for code, label in codebook.items()}
