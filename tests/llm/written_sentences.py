"""Hand-written evaluation sentences, independent of the seed table's templates. All people and numbers are fictional."""

import re
from collections import Counter

import pyarrow as pa

from lendloom.llm.pii_tagger import Tagger

# PII is annotated as «kind|text».
SENTENCES = """
Yesterday «name|Rachel Okonkwo» moved to «address|7 Birchwood Crescent» after the flood.
The contract was witnessed by «name|Peter van Dalen» and «name|Olga Marchetti».
Invoices go to «name|Tobiah Wrenfield», who sits on the second floor.
Attn: «name|Ingrid Solvang», Accounts Payable
Kind regards, «name|Yusuf Demirci»
We interviewed Prof. «name|Anneke Brouwer» about the Northern Lights.
"I never agreed to that," said «name|Kevin Albright».
The parcel for «name|Susan K. Thorne» was left at «address|310 West Harbour Road».
Our new office is at «address|1600 Lakeshore Drive, Springfield, IL 60000».
Deliveries to «address|Flat 2, 18 Quarry Lane» are suspended.
They rent a room at «address|Hauptstrasse 14» in the old town.
The twins were born on «birth|14 February 2009» and started school in 2015.
DOB: «birth|07/23/1975»
Date of birth «birth|1988-11-02», as shown on the form.
Her birthday is «birth|June 5, 1962».
You can reach the night desk on «contact|555-010-7788» or at «contact|desk@clinic.example».
Mobile: «contact|07700 900123»
Call me on «contact|020 555 0199» after six.
Send it to «contact|j.doe (at) example (dot) com» please.
Refunds are paid to «account|DE00 1234 5678 9012 3456 78» within ten days.
The card «account|4000 0000 0000 0002» was declined.
Passport number «account|X12345678» expires next year.
His social security number is «account|000-98-7654».
The request came from «host|203.0.113.42» at 10:15:07.
Bind the adapter «host|00:1a:2b:3c:4d:5e» to «host|198.51.100.7:8443».
The Supreme Court ruled on 12 March 2019 that the Data Protection Act applies.
George Mason University and the Royal Albert Hall both open at 09:00.
The project name is Blue Horizon, and the budget is $12,500.
Version 10.4.2 of Visual Studio Code fixes 37 bugs.
Order 48213377 shipped from New York on 2024-05-17.
After lunch «name|Helen Oyelaran» showed «name|Marek Dzik» around the plant.
Cc: «name|Liesel Hartmann»
A spokesperson, «name|David Achterberg», declined to comment.
Dear Mrs. «name|Pemberton», thank you for your letter of 4 May 2021.
The patient, «name|Noor Rahimi», was born «birth|22.09.1991» and discharged on Monday.
Photographs by «name|Isabel Ferreira-Lund» and the National Trust.
Please return the keys to «address|88 Orchard Avenue» by Friday.
He grew up at «address|5 Rue des Lilas» and later at «address|2417 Cedar Boulevard».
Birthdate: «birth|1979-03-30»
Our fax is «contact|(555) 010-2299» and our inbox is «contact|front.office@shop.example».
Text «contact|+44 7700 900456» if the gate is locked.
Ring «contact|0161 496 0000» and ask for the Duty Manager.
IBAN «account|GB00TEST00000012345678» belongs to the landlord.
Transfer it to account «account|0012345678» today.
Logins from «host|192.0.2.200» and «host|2001:db8::8a2e:370:7334» were blocked.
Paul Street Market opens at 7, and Victoria Station closes at 23:30.
The Second World War ended on 2 September 1945.
Part 555-0100-A costs 1,299.00 and weighs 4.5 kg.
""".strip().splitlines()

_ANNOTATION_PATTERN = re.compile(r"«(\w+)\|(.*?)»")


def evaluate_tagger(tagger: Tagger) -> dict[str, tuple[int, int, int]]:
    """Return the (exact match, predicted, annotated) span counts for each PII kind."""
    texts = [_ANNOTATION_PATTERN.sub(r"\2", sentence) for sentence in SENTENCES]
    annotated = {
        (text, *annotation)
        for text, sentence in zip(texts, SENTENCES)
        for annotation in _ANNOTATION_PATTERN.findall(sentence)
    }
    tagged_texts = zip(texts, tagger.tag(pa.array(texts)))
    predicted = {
        (text, kind, text[start:end])
        for text, spans in tagged_texts
        for start, end, kind in spans
    }
    counters = [
        Counter(kind for _, kind, _ in spans)
        for spans in (annotated & predicted, predicted, annotated)
    ]
    return {kind: tuple(counter[kind] for counter in counters) for kind in tagger.kinds}
