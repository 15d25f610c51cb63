"""Word lists and alphabets for detecting person names and generating surrogates."""

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    ("latin", "female"): """
        Aisha Alice Amélie Ana Anna Barbara Birgit Carmen Catherine Claudia Elena Elizabeth Emily Emma Fatima Françoise
        Giulia Hannah Helen Irina Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie
        Mary María Monika Nancy Natalia Nathalie Olga Olivia Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan
        Ursula""",
    ("latin", "male"): """
        Ahmed Alejandro Alexander Ali Andreas Andrew Antonio Bob Carlos Charles Daniel David Edward François George
        Giuseppe Hans Ibrahim Ivan Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Manuel Matthew
        Michael Miguel Mohammed Muhammad Nicolas Omar Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan
        Thomas William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("arabic", "female"): "فاطمة عائشة مريم خديجة زينب ليلى",
    ("arabic", "male"): "محمد أحمد محمود إبراهيم يوسف مصطفى",
}

# Some of the most common surnames worldwide.
SURNAMES = "smith johnson williams jones miller garcía garcia rodríguez müller schmidt silva khan singh nguyen".split()

# Common characters in Chinese and Korean names: (surnames, female given names, male given names).
HAN_NAME_CHARS = (
    "王李张刘陈杨黄赵吴周徐孙朱胡郭何林",
    "芳娜敏静丽艳娟秀英婷玲梅",
    "伟强磊军勇杰涛明超刚浩鹏",
)
HANGUL_NAME_CHARS = (
    "김이박최정강조윤장임한오신권황",
    "서지은연미희혜예",
    "민준수현호우훈철",
)

# Titles precede a name and are grouped by the gender they indicate. Honorifics follow a name.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora السيدة الدكتورة",
    "male": "Mr Sir Herr Monsieur Señor Sr Signor السيد الدكتور",
    "": "Dr Prof",
}
HONORIFICS = "先生 女士 小姐 教授 博士 老师 医生 씨 님".split()

# Context cues that directly precede or follow a person name, as Java regexes.
CUES_BEFORE = (
    *(
        "name is",
        "name:",
        "named",
        "dear",
        "signed",
        "signed by",
        "written by",
        "author:",
        "regards,",
        "sincerely,",
    ),
    *("spoke with", "thanks to", "ich heiße", "m'appelle", "me llamo", "зовут"),
)
CUES_AFTER = (
    "said",
    "says",
    "wrote",
    "told",
    "asked",
    "was born",
    "died",
    "who",
    "aged",
    "sagte",
    "a déclaré",
    "dijo",
)
INTRODUCTION_CUES = "我叫 他叫 她叫 名叫 姓名： 姓名:".split()

# Particles can occur inside a name. Stopwords are never part of one, even when capitalized.
NAME_PARTICLES = "van von der den da di bin ibn".split()
NAME_STOPWORDS = """
    the this that dear hello in on at by for from with and but if when then new north south east west saint street road
    city company group bank university inc ltd gmbh monday tuesday wednesday thursday friday saturday sunday""".split()

# Suffixes that rarely occur outside surnames, by gender.
GENDER_INDICATOR_SUFFIXES = {
    "female": "ová ova ова ева ская",
    "male": "ov ski ов ев ский όπουλος",
}

# (female, male) suffixes for synthetic given names, by script.
GIVEN_NAME_SUFFIXES = {
    "latin": ("a", "o"),
    "cyrillic": ("а", "ор"),
    "greek": ("α", "ος"),
    "arabic": ("ة", "د"),
}

# Surname suffixes that indicate gender in Slavic languages and Greek.
GENDERED_SUFFIXES = (
    "ová ova eva ov ev ska ski ова ева ина ов ев ин ская ский ου ος ης ας η".split()
)

# Characters are substituted within their group, which preserves the script and keeps names pronounceable.
CHARACTER_GROUPS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöùúûü",
    "аеиоуыэюяё",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    *HAN_NAME_CHARS,
    *HANGUL_NAME_CHARS,
)

# Fallback for letters outside these groups: common letters of the same script, keyed by Java regex script name.
SCRIPT_LETTERS = {
    "Latin": "bcdfghklmnprstvz",
    "Cyrillic": "бвгдзклмнпрст",
    "Greek": "βγδκλμνπρστ",
    "Arabic": "ابتجحدرسعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטילמנסעפקרשת",
    "Devanagari": "कगचजटडतदनपबमयरलवस",
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡林",
    "Hiragana": "あかさたなはまやらわきしちにみり",
    "Katakana": "アカサタナハマヤラワキシチニミリ",
    "Hangul": "김이박최정강조윤장임한오서신권황",
}
