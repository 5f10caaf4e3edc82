-- Till-transaction and related-party flags per document.
with d as (
    select doc_id, description, buyer_id, recipient_id from bo_headers
    union all select doc_id, comment, buyer_id, recipient_id from pos_register)
select d.doc_id,
       case when contains(lower(d.description), 'do transakcji') then 1 end as fp,
       case when p.is_related then 1 end as tp
from d left join parties p
  on p.party_id = case when trim(coalesce(d.recipient_id, '')) <> '' then d.recipient_id else d.buyer_id end
