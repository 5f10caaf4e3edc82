-- Margin subtype per document from its notes; lowest matching wording wins.
with w(margin_id, wording) as (values
    (1, 'procedura marży dla biur podróży'),
    (2, 'procedura marży - towary używane'),
    (3, 'procedura marży - dzieła sztuki'),
    (4, 'procedura marży - przedmioty kolekcjonerskie i antyki')),
m as (
    select n.doc_id, min(w.margin_id) as margin_id
    from doc_notes n join w on lower(rtrim(n.value)) = w.wording
    group by n.doc_id)
select doc_id, margin_id,
       case when margin_id = 1 then 1 end as p_pmarzy_2,
       case when margin_id = 2 then 1 end as p_pmarzy_3_1,
       case when margin_id = 3 then 1 end as p_pmarzy_3_2,
       case when margin_id = 4 then 1 end as p_pmarzy_3_3
from m
