-- Paid unless both times are known and the due time is later than the issue time.
with d as (
    select doc_id, issued_at, due_at from bo_headers
    union all
    select doc_id, try_strptime(issued_text, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(due_text, '%Y-%m-%d %H:%M:%S.%g')
    from pos_register)
select doc_id,
       not coalesce(due_at > issued_at, false) as paid,
       case when not coalesce(due_at > issued_at, false) then coalesce(due_at::date, issued_at::date) end as paid_on
from d
