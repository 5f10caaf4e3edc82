-- Transfer-paid documents with the seller's cleaned account and bank name.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id),
s as (
    select tc.till_id, c.bank_name,
           replace(replace(case when trim(coalesce(c.account, '')) <> '' then c.account else p.account end, ' ', ''), '-', '') as account
    from tc join companies c on c.company_id = tc.company_id left join parties p on p.party_id = c.party_id),
d as (
    select doc_id, till_id, payment_form_id from bo_headers
    union all select doc_id, till_id, payment_form_id from pos_register)
select d.doc_id, s.account, s.bank_name
from d join payment_forms f on f.payment_form_id = d.payment_form_id and f.kind = 2
join s on s.till_id = d.till_id
where trim(coalesce(s.account, '')) <> ''
