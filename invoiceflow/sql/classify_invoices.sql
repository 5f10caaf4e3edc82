-- Invoice kind per document; the first matching rule wins.
with adv as (
    select distinct h.doc_id
    from (select doc_id, unnest(advances) as a from bo_headers) h
    where h.a.advance_id in (select doc_id from bo_headers)),
docs as (
    select doc_id, 'backoffice' as source, doc_type = 'correction' as is_correction, is_advance, is_simplified
    from bo_headers
    union all
    select doc_id, 'pos', type_code is distinct from 'F', false, coalesce(buyer_id = '' and recipient_id = '', false)
    from pos_register)
select d.doc_id, d.source,
       case when a.doc_id is not null then 'ROZ'
            when not is_correction and is_advance = false then 'VAT'
            when not is_correction and is_advance = true then 'ZAL'
            when not is_correction and is_simplified = true then 'UPR'
            when is_correction and is_advance = false then 'KOR'
            when is_correction and is_advance = true then 'KOR_ZAL'
            else 'VAT' end as kind
from docs d left join adv a on a.doc_id = d.doc_id
