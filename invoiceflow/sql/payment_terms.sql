-- Payment terms: due date with each payment's form name; one row for documents without payments.
with bo as (
    select doc_id, due_at::date as due_date, payments from bo_headers),
bo_rows as (
    select doc_id, due_date, p.payment_id as payment_id, p.payment_form_id as pf
    from (select doc_id, due_date, unnest(payments) as p from bo where len(payments) > 0)
    union all
    select doc_id, due_date, null, null from bo where payments is null or len(payments) = 0
    union all
    select doc_id, try_strptime(due_text, '%Y-%m-%d %H:%M:%S.%g')::date, null, null from pos_register)
select r.doc_id, r.payment_id, r.due_date, f.name as form_name
from bo_rows r left join payment_forms f on f.payment_form_id = r.pf
